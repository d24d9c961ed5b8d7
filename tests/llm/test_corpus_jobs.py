"""Small tables that the tests build.  All names, numbers, keys and texts in them
are made up."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tierflow.llm import (
    exact_dedup, mixing, near_dedup, packing, personal_data, quality_classifier, quality_rules,
    secret_scan, sharding,
)
from tierflow.llm.char_tagger import CharTagger
from tierflow.llm.similar import candidate_buckets
from tierflow.llm.tables import number_within
from tierflow.llm.tokens import WordEncoder, encode_column

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(rng, words):
    return " ".join("".join(rng.choice("abcdeghilmnorst") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [_prose(rng, rng.randint(30, 120)) for _ in range(60)]
    near = base[0].split()
    near[20] = "changed"
    lines = "\n".join([base[1], base[2], "short", base[3]])
    odd = [None, "", " \n\t ", "a", "É" * 30, base[4] * 40, " ".join(near), lines, "x y z", "x y z"]
    return base + [base[5]] * 25 + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", [None, "a", "b", "c"][i % 4 if i % 3 else 1], i, "no", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark, texts):
    rows = [(i, 1, 0) for i in range(60)] + [(None, 1, 0), (3, None, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_shards_have_near_equal_bytes(docs, empty, texts):
    rows = sharding.kd_shards(docs, ("lang", "source", "n_chars"), 6).collect()
    sizes = defaultdict(int)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        sizes[r["shard"]] += r["size"]
    assert len(rows) == len(texts) and set(sizes) == set(range(6))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    assert sharding.kd_shards(empty, ("source",), 6).count() == 0


def test_numbers_have_no_gaps_in_large_groups(spark):
    df = spark.range(3000).select("id", (F.col("id") % 100 == 0).alias("group"))
    rows = number_within(df, ["group"], ["id"], "n", rows_per_task=200).collect()
    for group in (True, False):
        found = sorted(r["n"] for r in rows if r["group"] == group)
        assert found == list(range(len(found)))


def test_exact_copies(spark, docs, empty, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    want = {(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
             hashlib.sha256((t or "").encode()).hexdigest()) for i, t in enumerate(texts)}
    assert {tuple(r) for r in exact_dedup.copy_groups(docs, fan_in=2).collect()} == want
    assert exact_dedup.copy_groups(empty).count() == 0
    same = spark.createDataFrame([(1, "t"), (1, "t"), (None, "t")], "doc_id long, text string")
    rows = exact_dedup.copy_groups(same).collect()
    assert sum(r["kept"] for r in rows) == 1 and {r["keep_id"] for r in rows} == {1}


def test_mix_meets_targets(docs, empty, texts):
    rows = mixing.plan_mix(docs).collect()
    size = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    taken, target, total = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert r["size"] == size[r["doc_id"]] and 0 <= r["copies"] <= 3
        taken[r["source"]] += r["size"] * r["copies"]
        total[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
    assert math.isclose(sum(target.values()), sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= max(size.values()) for s in target)
    assert mixing.share_out({"a": 10, "b": 100, None: 1000}) == {"a": 30.0, "b": 300.0, None: 780.0}
    assert mixing.plan_mix(empty).count() == 0
    assert mixing.take_mix(docs).count() == sum(r["copies"] for r in rows)


def test_rule_counts_match_a_plain_count(docs, empty, labels, texts):
    for r in quality_rules.rate_documents(docs, quality_rules.fit_forest(docs, labels)).collect():
        text = texts[r["doc_id"]] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert tuple(r[1:6]) == want
        assert r["base_failed"] == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert not (r["base_failed"] and r["kept"])
    assert quality_rules.keep_good_documents(docs, labels).columns == docs.columns
    assert quality_rules.keep_good_documents(empty, labels).count() == 0


def test_classifier_holds_out_on_real_labels(spark, data_root, empty):
    folder = os.path.join(data_root, "sf0.01")
    rows = quality_classifier.document_scores(spark, folder)
    known = rows.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in known]) > 0.95
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_classifier.train(empty, labels).any() == np.False_


def test_secret_forms_and_entropy():
    key = "q9Xw2Lr7Tz4Kb8Vn3Hd6Yc1P"  # made up
    base, spans = secret_scan.find_secrets(f"Password: 'hunter22' and {key} but tokens=abc, {'ab' * 12}")
    assert [s.kind for s in base] == ["assign", "hex"] and [s.kind for s in spans] == ["assign", "entropy", "hex"]
    for plain in (None, "", "internationalization-of-words 2024-01-02-2024-01-03 a/path/of/many/words/12"):
        assert secret_scan.find_secrets(plain) == ([], [])
    assert secret_scan.dense_parts("ab" * 20, 2.0) == []


def test_personal_data_forms(spark, empty):
    text = "Write to a.b@mail.example.com, 10.0.300.1, 10.0.30.1, +1 (555) 555-0199 or 4111 1111 1111 1111."
    found = [(s.kind, text[s.start : s.end]) for s in personal_data.exact_forms(text)]
    assert found == [("email", "a.b@mail.example.com"), ("ip", "10.0.30.1"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 555-0199")]
    rows = spark.createDataFrame([(1, text), (2, None), (3, "9" * 50_000)], "doc_id long, text string")
    got = {r["doc_id"]: tuple(r[1:5]) for r in personal_data.scan_personal_data(rows, None).collect()}
    assert got == {1: (1, 1, 1, 1), 2: (0,) * 4, 3: (0,) * 4}
    assert personal_data.fit_tagger(empty) is None


def test_tagger_learns_spans():
    """Digits in a row are a span; the gradient agrees with a difference quotient."""
    rng = np.random.default_rng(2)
    x = rng.choice([1, 2, 14], (200, 12), p=[0.3, 0.5, 0.2])
    y = np.where(x == 1, np.where(np.pad(x, ((0, 0), (1, 0)))[:, :-1] == 1, 2, 1), 0)
    tagger = CharTagger(3, hidden=6)
    _, slopes = tagger.gradient(x[:4], y[:4])
    before = tagger.p["own_back"][1, 2]
    losses = []
    for shift in (1e-5, -1e-5):
        tagger.p["own_back"][1, 2] = before + shift
        losses.append(tagger.gradient(x[:4], y[:4])[0])
    tagger.p["own_back"][1, 2] = before
    assert math.isclose((losses[0] - losses[1]) / 2e-5, slopes["own_back"][1, 2], rel_tol=1e-3, abs_tol=1e-7)
    tagger.fit(x, y, steps=120, batch=50)
    assert (tagger.decode(x) == y).mean() > 0.98


def test_tokens_equal_the_tokenizer(texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    latin = " ".join(f"a{chr(c)}b {chr(c)}" for c in range(128, 0x260))
    column = [*texts, latin, "It's THE!! don't<|endoftext|> x.,. 'tis a' ab12 ΣΑΣ ét́   　"]
    plain = Tokenizer.from_file(file)
    got = [part[a:b].tolist() for part, at in encode_column(pa.array(column), WordEncoder(file)) for a, b in zip(at, at[1:])]
    assert got == [plain.encode(t or "", add_special_tokens=False).ids + [1] for t in column]


def test_packing_is_gapless_and_full(docs, empty, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    rows = packing.pack(packing.token_pieces(docs, file, 512).checkpoint(), 512).collect()
    used = defaultdict(list)
    for r in rows:
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in used.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    gaps = []  # best fit, piece by piece
    for length in sorted((r["length"] for r in rows), reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append(min(fitting, default=512) - length)
    assert len(used) == len(gaps)
    assert packing.pack_documents(empty, file).count() == 0
    ids = packing.token_sequences(docs, file, 512).collect()
    assert sorted(len(r["ids"]) for r in ids) == sorted(sum(n for _, n in p) for p in used.values())


def test_near_duplicates_match_all_pairs(docs, empty, texts):
    def bag(text):
        words = WORD.findall(text or "")
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    bags = [bag(t) for t in texts]
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sum((bags[i] & bags[j]).values()) >= 0.8 * sum((bags[i] | bags[j]).values()):
                old, new = max(want[i], want[j]), min(want[i], want[j])
                want = [new if c == old else c for c in want]
    assert {tuple(r) for r in near_dedup.near_duplicate_classes(docs).collect()} == set(enumerate(want))
    assert near_dedup.near_duplicate_classes(empty).count() == 0


def test_one_row_of_each_class_stays(spark, texts):
    """Null and repeated doc_ids neither lose a text nor keep a copy."""
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[0]), (7, texts[1]), (8, texts[3])]
    df = spark.createDataFrame([(*r, n) for n, r in enumerate(rows)], "doc_id long, text string, extra int")
    kept = near_dedup.keep_one_of_each(df)
    assert kept.columns == df.columns
    want = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (8, texts[3])]
    assert sorted((r[:2] for r in kept.collect()), key=str) == sorted(want, key=str)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**63, 200).astype(np.uint64)
    one, two = rng.integers(1, 9, 200), rng.integers(1, 9, 200)
    agree = []
    for shift in range(60):
        seeds = hashes + np.uint64(shift * 7919)
        a, b = (near_dedup.bag_signatures(np.zeros(200, int), seeds, c, 1) for c in (one, two))
        agree.append((a == b).mean())
    assert abs(np.mean(agree) - np.minimum(one, two).sum() / np.maximum(one, two).sum()) < 0.03


def test_unlike_items_alone_in_a_bucket_are_no_candidates(spark):
    outlines = spark.createDataFrame([(1, 0), (2, 1), (3, 100), (4, 101)], "item long, outline long")
    rows = [(10, 1), (10, 2), (10, 2), (20, 1), (20, 3), (30, 4), (40, 1), (40, 3), (40, 4)]
    buckets = spark.createDataFrame(rows, "bucket long, item long")
    got = candidate_buckets(buckets, outlines, lambda ours, theirs: F.abs(ours - theirs) < 10)
    assert sorted((r["bucket"], r["item"]) for r in got.collect()) == [(10, 1), (10, 2), (40, 1), (40, 3), (40, 4)]

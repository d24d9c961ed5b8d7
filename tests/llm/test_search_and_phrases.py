"""Benchmark passages, ranked search and phrases, each against a plain-Python
version of it.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tierflow.llm import benchmark_overlap, phrases, ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, runs string, words string"
ITEMS = "item_id long, text string, rank int"


def _words(text):
    return [w.translate(LOWER) for w in WORD.findall(text or "")]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    vocabulary = ["the", "of", "And", "Élan", "x1", "日本", "tea", "cup", "red", "blue", "ant", "owl"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "-"]) for _ in range(n))
    texts = [text(rng.randint(1, 60)) for _ in range(120)] + [None, "", " .,\n", "tea", "the cup " * 400]
    texts += [texts[3]] * 60 + ["Mixed: " + texts[5].upper() + " end"]
    return [(None if i % 50 == 7 else i % 170, t, [None, "en", "und", "fr"][i % 4], "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def items(rows):
    cut = [(k, " ".join(_words(rows[k][1])[2:16]), 1) for k in (3, 5, 8)]
    return cut + [(20, "red OWL", 1), (21, "tea", 1), (22, None, 1), (23, "", 1), (None, "blue blue ant x1", 1), (20, "of unseen", 2), (20, "red OWL", 1)]


def _overlap(docs, items, size):
    windows = defaultdict(set)
    for item, text, _ in items:
        w = _words(text)
        for s in range(max(len(w) - size + 1, 1 if w else 0)):
            windows[tuple(w[s : s + size])].add(item)
    out = []
    for doc, text, *_ in docs:
        w, hit, found = _words(text), set(), set()
        for n in {len(k) for k in windows}:
            for s in range(len(w) - n + 1):
                if tuple(w[s : s + n]) in windows:
                    hit |= set(range(s, s + n))
                    found |= windows[tuple(w[s : s + n])]
        out.append((doc, len(w), len(hit), tuple(sorted(str(i) for i in found if i is not None))))
    return Counter(out)


@pytest.mark.parametrize("most_broadcast", [1000, 0])
def test_passages_equal_a_plain_search(spark, rows, items, most_broadcast):
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    found = benchmark_overlap.find_passages(docs, spark.createDataFrame(items, ITEMS), 4, most_broadcast).collect()
    got = Counter((r["doc_id"], r["n_words"], sum(b - a for a, b in r["runs"]), tuple(r["items"])) for r in found)
    assert got == _overlap(rows, items, 4)


def test_words_of_documents_are_not_held_while_grouping(spark, rows, items):
    found = benchmark_overlap.find_passages(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, ITEMS), 4)
    plan = found._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in plan.splitlines() if "collect_set" in line]
    assert grouped and not any(re.search(r"\b(words|window)#", line) for line in grouped)


def test_passages_are_removed_and_all_else_stays(spark):
    docs = spark.createDataFrame(
        [(1, "Before: One two, THREE four -- after.", "a"), (2, None, "b"), (3, "clean  text", None), (3, "clean  text", None)],
        "doc_id long, text string, sha256 string")
    items = spark.createDataFrame([(7, "one two three", 0), (8, "two three four", 0)], ITEMS)
    spans = benchmark_overlap.without_passages(docs, items, "spans", 3)
    assert spans.columns == docs.columns
    clean = [(2, None, "b"), (3, "clean  text", None), (3, "clean  text", None)]
    assert Counter(map(tuple, spans.collect())) == Counter([(1, "Before:  -- after.", "a"), *clean])
    assert Counter(map(tuple, benchmark_overlap.without_passages(docs, items, size=3).collect())) == Counter(clean)
    assert benchmark_overlap.without_passages(docs, items.limit(0), size=3).count() == 4


def _ranking(docs, items, limit):
    found = [(d, Counter(_words(t))) for d, t, *_ in docs]
    total, length = sum(1 for _, c in found if c), sum(c.total() for _, c in found)
    held = Counter(w for _, c in found for w in c)
    queries = defaultdict(set)
    for item, text, _ in items:
        queries[item] |= set(_words(text))
    out = []
    for item, terms in queries.items():
        scores = []
        for doc, c in found:
            norm = 50 + 50 * c.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm))
                        for t in terms if t in c)
            scores += [(-score, doc is None, doc or 0)] if score > 0 else []
        out += [(item, rank, None if null else doc, -s) for rank, (s, null, doc) in enumerate(sorted(scores)[:limit], 1)]
    return Counter(out)


@pytest.mark.parametrize(("limit", "round_terms"), [(5, 1000), (50, 6), (500, 1000)])
def test_search_equals_scoring_every_document(spark, rows, items, limit, round_terms):
    docs = spark.createDataFrame(rows, DOCS).repartition(7)
    found = ranked_search.search(docs, spark.createDataFrame(items, ITEMS), limit, round_terms)
    assert Counter(map(tuple, found.collect())) == _ranking(rows, items, limit)


def _phrases(docs, least, limit):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = []
    for lang, c in counts.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= 80 * c[p[i : i + k]]}
        best = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, n, p.decode(), -a, left, right, totals[lang], -s) for n, (s, a, p, left, right) in enumerate(sorted(best)[:limit], 1)]
    return Counter(out)


@pytest.mark.parametrize(("least", "limit"), [(3, 1000), (5, 4)])
def test_phrases_equal_counting_all_of_them(spark, rows, least, limit):
    docs = spark.createDataFrame(rows, DOCS).repartition(6)
    assert Counter(map(tuple, phrases.collocations(docs, least, limit).collect())) == _phrases(rows, least, limit)


def test_blocks_of_phrases_are_handled_one_at_a_time(spark, rows, monkeypatch):
    count = phrases._key_counts

    def only_one(batch, frequent):
        assert batch.num_rows == 1
        return count(batch, frequent)

    monkeypatch.setattr(phrases, "_key_counts", only_one)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert phrases.collocations(spark.createDataFrame(rows, DOCS).coalesce(1), 5, 4).count() > 0
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == size


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 10**13
    rows = [("en", "a", big, 1), ("en", "b", big + 1, 1), ("en", "a b", big - 1, 2)]
    found = phrases.scored(spark.createDataFrame(rows, "lang string, phrase string, count long, words int")).first()
    assert found["score"] == 2_000_000 * (big - 1) // (2 * big + 1)


def test_empty_tables_give_empty_results(spark, rows, items):
    docs, none = spark.createDataFrame(rows[:9], DOCS), spark.createDataFrame([], DOCS)
    queries, no_items = spark.createDataFrame(items, ITEMS), spark.createDataFrame([], ITEMS)
    assert phrases.collocations(none).count() == 0
    assert ranked_search.search(none, queries).count() == ranked_search.search(docs, no_items).count() == 0
    assert benchmark_overlap.find_passages(none, queries).count() == 0
    assert {tuple(r["runs"]) for r in benchmark_overlap.find_passages(docs, no_items).collect()} == {()}


def test_names_of_items_are_hashed_in_text_order(spark, tmp_path):
    docs = [(1, "one two three four five six seven eight nine ten eleven", "en", "", "")]
    items = [(10, "one two", 0), (9, docs[0][1], 0), (8, "zero", 0)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
    row = benchmark_overlap.contaminated_documents(spark, str(tmp_path)).first()
    assert tuple(row) == (1, 11, 11, 2, hashlib.sha256(b"10,9").hexdigest(), True)

from pyspark.sql import functions as F

from tierflow.llm.tables import number_within


def test_numbers_do_not_depend_on_the_number_of_tasks(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") % 3 > 0, F.lit("large")).when(F.col("id") % 7 > 0, F.lit("small")).alias("kind"), "id"
    )
    numbered = {
        size: {(r.kind, r.id): r.n for r in number_within(rows, ["kind"], ["id"], "n", size).collect()}
        for size in (100, 900, 200_000)
    }
    assert numbered[100] == numbered[900] == numbered[200_000]
    for kind in ("large", "small", None):
        found = sorted(n for (k, _), n in numbered[100].items() if k == kind)
        assert found == list(range(len(found)))

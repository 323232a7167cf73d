from pyspark.sql.functions import col

from candlemill.llm.copies import number_duplicates
from candlemill.llm.rows import nest_row
from tests.llm.corpora import assert_same_multiset


def test_numbers_duplicates_consecutively_regardless_of_partitioning(
    spark, tiny_slices
):
    def collect_numbered_rows(num_partitions: int) -> list:
        df = spark.range(0, 300, 1, num_partitions).selectExpr(
            "if(id < 200, id % 2, id - id DIV 298) AS key", "id % 7"
        )
        return (
            number_duplicates(nest_row(df, col("key").alias("content")))
            .select("content", "copy", "row")
            .collect()
        )

    group_sizes = {0: 100, 1: 100, **dict.fromkeys(range(200, 299), 1), 297: 2}
    rows = collect_numbered_rows(1)
    assert_same_multiset(
        (row[:2] for row in rows),
        [(key, i) for key, size in group_sizes.items() for i in range(size)],
    )
    assert_same_multiset(collect_numbered_rows(5), rows)

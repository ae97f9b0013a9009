import operator
import random
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from cardledger.llm.arrays import merge_overlapping_spans, running, value_counts
from tests.support import make_dataframe, rows


def test_running_sums_and_value_counts_across_array_lengths(spark):
    arrays = [
        random.Random(size).choices(range(5), k=size)
        for size in (*range(10), 16, 17, 1000)
    ]
    values = F.col("values")
    input_df = make_dataframe(spark, "values array<int>", zip(arrays))
    actual = rows(input_df.select(running(values, operator.add), value_counts(values)))
    assert [sums for sums, _ in actual] == [list(accumulate(array)) for array in arrays]
    assert [dict(counts) for _, counts in actual] == [
        Counter(array) for array in arrays
    ]


def test_merges_overlapping_but_not_adjacent_spans(spark):
    unsorted = [(9, 10), (2, 3), (0, 6), (5, 9), (0, 6)]
    spans_df = make_dataframe(
        spark, "spans array<struct<start:int,end:int>>", zip([unsorted, []])
    )
    merged = [
        [tuple(span.values()) for span in spans]
        for (spans,) in rows(spans_df.select(merge_overlapping_spans(F.col("spans"))))
    ]
    assert merged == [[(0, 9), (9, 10)], []]

"""Key lookups on large tables, using predicate pushdown to avoid a full scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, shiftright

from fanpulse.operators.joins import semi_join

# Beyond this many ranges, evaluating the predicates on each row costs more than page skipping saves.
MAX_RANGES = 200
NUM_ID_BUCKETS = 4096


def merge_ranges(
    ranges: Sequence[tuple[int, int]], min_gap: int
) -> list[tuple[int, int]]:
    """Merge sorted ``(min, max)`` pairs into at most ``MAX_RANGES`` ranges, splitting at the widest gaps."""
    gaps = {i: ranges[i][0] - ranges[i - 1][1] - 1 for i in range(1, len(ranges))}
    split_indices = sorted(
        (i for i in gaps if gaps[i] >= min_gap), key=gaps.get, reverse=True
    )[: MAX_RANGES - 1]
    boundaries = sorted({0, *split_indices, len(ranges)})
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip(boundaries, boundaries[1:])
    ]


def lookup_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in ``keys_df``. Both should be stored tables.

    The first join key is an integer id that the files are sorted by. A bounded number of range predicates covering
    the requested ids is pushed down to the scan, which reads only the files and pages whose statistics overlap one.
    """
    id_col = join_keys[0]
    n_keys, min_id, max_id = keys_df.agg(
        count("*"), F.min(id_col), F.max(id_col)
    ).first()
    if min_id is None:
        return df.limit(0)
    shift = (
        0
        if n_keys <= NUM_ID_BUCKETS
        else ((max_id - min_id) // NUM_ID_BUCKETS).bit_length()
    )
    by_bucket = keys_df.dropna(subset=id_col).groupBy(
        shiftright(id_col, shift).alias("cell")
    )
    # Collects at most NUM_ID_BUCKETS + 1 rows to the driver.
    bucket_ranges = sorted(
        by_bucket.agg(F.min(id_col), F.max(id_col)).drop("cell").collect()
    )
    predicates = [
        (
            f"{id_col} = {low}"
            if low == high
            else f"{id_col} >= {low} AND {id_col} <= {high}"
        )
        for low, high in merge_ranges(bucket_ranges, 1 << shift)
    ]
    return semi_join(df.filter(" OR ".join(predicates)), keys_df, join_keys, n_keys)

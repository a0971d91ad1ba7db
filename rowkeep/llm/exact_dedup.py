"""Find documents with identical text using deterministic block ids, which are unaffected by hash collisions.

Texts are split into fixed-size blocks, which are sorted and ranked so that two blocks share an integer id (the `name`
column) only if they are equal. Adjacent ids are then paired and ranked the same way, level by level, until each
document has a single content id. Hashing only selects the bucket in which a value is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from rowkeep.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    join_results,
    find_hot_keys,
    document_key_exprs,
    select_keyed_texts,
    save,
    temporary_checkpoints,
    aggregate_for_skew_join,
    union_all,
)

BLOCK_BYTES = 2048

# Id layout, from the most significant bit: level, hot-bucket flag (`crowded`), bucket, rank within the bucket.
_BUCKET_BITS = 24
_RANK_BITS = 32


def find_exact_duplicates(
    docs: DataFrame,
    *,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents with byte-identical text and mark the largest id in each group as kept.

    Adds `keep_id`, `group_size` and `kept`. Null and empty texts form one group. Duplicate rows count once and get the
    same result. A row with a null id is kept, with a `group_size` of 1 and a null `keep_id`.
    """
    key_exprs = document_key_exprs(id_col, text_col)
    return join_results(
        docs,
        _find_duplicate_groups(select_keyed_texts(docs, id_col, text_col), block_bytes),
        key_exprs,
    ).withColumns(
        {
            "keep_id": coalesce("keep_id", key_exprs["doc_id"]),
            "group_size": coalesce("group_size", lit(1)),
            "kept": coalesce(col("keep_id") == key_exprs["doc_id"], lit(True)),
        }
    )


def drop_exact_copies(
    docs: DataFrame,
    *,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, deduplicated by document key, with the input schema."""
    key_exprs = document_key_exprs(id_col, text_col)
    duplicates = _find_duplicate_groups(
        select_keyed_texts(docs, id_col, text_col), block_bytes
    ).filter("doc_id != keep_id")
    keyed_df = docs.select(
        *(expr.alias(name) for name, expr in key_exprs.items()),
        struct("*").alias("row"),
    )
    deduplicated_df = (
        keyed_df.filter("doc_id IS NOT NULL")
        .join(duplicates, list(DOCUMENT_KEY_COLUMNS), "left_anti")
        .dropDuplicates(list(DOCUMENT_KEY_COLUMNS))
    )
    return deduplicated_df.select("row.*").union(
        docs.filter(key_exprs["doc_id"].isNull())
    )


def _find_duplicate_groups(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return the documents that share their text with another, along with their group's `keep_id` and `group_size`."""
    content_ids = assign_content_ids(texts, block_bytes)
    groups = aggregate_for_skew_join(
        content_ids,
        ["name"],
        F.max("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
    )
    return content_ids.join(groups.filter("group_size > 1"), "name").drop("name")


def assign_content_ids(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return `DOCUMENT_KEY_COLUMNS` and a content id (`name`) that documents share if and only if their `text` is equal.

    The texts are shuffled once. Each later level halves the row count and skips documents already reduced to one id.
    """
    blocks = _split_into_blocks(texts, block_bytes)
    hot_buckets = find_hot_keys(blocks, _hash_bucket())
    with temporary_checkpoints(texts.sparkSession) as checkpoint:
        levels = [
            checkpoint(
                _assign_value_ids(
                    blocks.withColumn("crowded", _hash_bucket().isin(hot_buckets)),
                    0,
                    bool(hot_buckets),
                )
            )
        ]
        max_blocks = levels[0].agg(F.max("parts")).first()[0] or 1
        for level in range(1, (max_blocks - 1).bit_length() + 1):
            levels.append(
                checkpoint(
                    _assign_value_ids(
                        _pair_adjacent_ids(levels[-1]), level, bool(hot_buckets)
                    )
                )
            )
        return save(
            union_all(levels)
            .filter("parts = 1")
            .select(*DOCUMENT_KEY_COLUMNS, "name")
            .distinct()
        )


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    num_blocks = greatest(ceil(length("data") / block_bytes), lit(1)).cast("int")
    encoded_df = texts.select(
        *DOCUMENT_KEY_COLUMNS, col("text").cast("binary").alias("data")
    )
    exploded_df = encoded_df.select(
        "*", explode(sequence(lit(0), num_blocks - 1)).alias("position")
    )
    block = substring("data", col("position") * block_bytes + 1, block_bytes)
    return exploded_df.select(
        *DOCUMENT_KEY_COLUMNS,
        num_blocks.alias("parts"),
        "position",
        block.alias("value"),
    )


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level's values. A pair can only be a hot key if both of its ids are."""
    left, right = (
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    next_level_cols = shiftright(col("parts") + 1, 1).alias("parts"), shiftright(
        "position", 1
    ).alias("position")
    pair = struct(left.alias("left"), right.alias("right"))
    return (
        ids_df.filter("parts > 1")
        .groupBy(*DOCUMENT_KEY_COLUMNS, *next_level_cols)
        .agg(pair.alias("value"), bool_and("crowded").alias("crowded"))
    )


def _hash_bucket() -> Column:
    return pmod(xxhash64("value"), lit(1 << _BUCKET_BITS))


def _assign_value_ids(
    values_df: DataFrame, level: int, has_hot_keys: bool
) -> DataFrame:
    """Replace each `value` with its id. Hot values are deduplicated, ranked and joined back, so Spark can split the skew."""
    prefix = shiftleft(col("crowded").cast("long") + 2 * level, _BUCKET_BITS)
    values_df = values_df.withColumn("bucket", prefix + _hash_bucket())
    value_id = shiftleft("bucket", _RANK_BITS) + dense_rank().over(
        Window.partitionBy("bucket").orderBy("value")
    )
    ids_df = values_df.filter("NOT crowded").withColumn("name", value_id)
    if has_hot_keys:
        hot_df = values_df.filter("crowded")
        id_lookup = (
            hot_df.select("bucket", "value")
            .distinct()
            .select("value", value_id.alias("name"))
        )
        ids_df = ids_df.unionByName(hot_df.join(id_lookup, "value"))
    return ids_df.drop("bucket", "value")

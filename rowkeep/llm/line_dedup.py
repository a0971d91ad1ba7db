"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from rowkeep.llm.expressions import let
from rowkeep.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    join_results,
    document_key_exprs,
    select_keyed_texts,
    save,
    aggregate_for_skew_join,
    text_or_empty,
)


def drop_common_lines(
    docs: DataFrame,
    *,
    min_documents: int = 3,
    min_length: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop lines that occur in at least `min_documents` documents, keeping each only in the one with the largest id.

    Lines are split on line feeds and normalized for comparison by trimming ASCII whitespace and lowercasing A-Z. Lines
    shorter than `min_length` code points after normalization are always kept. Counting uses only 128-bit line digests,
    with partial aggregation; the texts are shuffled once, to join them with the positions to drop.

    Adds `n_lines`, `dropped_lines` (sorted zero-based positions) and `kept_text`. A null or empty text is one empty
    line. A line repeated within a document counts once, as do duplicate rows. Rows with a null id keep all their lines.
    """
    digests = save(
        _line_digests(select_keyed_texts(docs, id_col, text_col), min_length)
    )
    digest_doc_pairs = digests.select("digest", "doc_id").distinct()
    doc_frequencies = aggregate_for_skew_join(
        digest_doc_pairs,
        ["digest"],
        count("*").alias("documents"),
        F.max("doc_id").alias("keeper"),
    )
    duplicate_lines = digests.join(
        doc_frequencies.filter(col("documents") >= min_documents), "digest"
    ).filter("doc_id != keeper")
    positions_df = duplicate_lines.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_set("position")).alias("dropped_lines")
    )

    dropped_positions = coalesce("dropped_lines", array().cast("array<int>"))
    all_lines = split(text_or_empty(text_col), "\n")
    return join_results(
        docs, positions_df, document_key_exprs(id_col, text_col)
    ).withColumns(
        {
            "n_lines": size(all_lines).cast("long"),
            "dropped_lines": dropped_positions,
            "kept_text": let(
                all_lines, lambda lines: _join_remaining_lines(lines, dropped_positions)
            ),
        }
    )


def _line_digests(texts: DataFrame, min_length: int) -> DataFrame:
    lines_df = texts.select(
        *DOCUMENT_KEY_COLUMNS, posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed_df = lines_df.withColumn(
        "line", btrim("line", lit(string.whitespace))
    ).filter(length("line") >= min_length)
    digest = substring(unhex(sha2(_ascii_lower(col("line")), 256)), 1, 16)
    return trimmed_df.select(*DOCUMENT_KEY_COLUMNS, "position", digest.alias("digest"))


def _ascii_lower(line: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster than `translate`, but is only safe on lines that are pure ASCII."""
    translated = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(line) == length(line), lower(line)).otherwise(translated)


def _join_remaining_lines(lines: Column, dropped_positions: Column) -> Column:
    remaining_positions = array_except(
        sequence(lit(0), size(lines) - 1), dropped_positions
    )
    return array_join(
        transform(remaining_positions, lambda position: lines[position]), "\n"
    )

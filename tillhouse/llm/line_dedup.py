"""Line-level deduplication across documents, to remove boilerplate such as menus, footers and notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import ascii_lower
from tillhouse.llm.frames import ROW_KEY, let, row_key_columns, salted_join
from tillhouse.llm.words import WHITESPACE
from tillhouse.scratch import materialize


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Deduplicate lines, returning `doc_id`, the cleaned `text`, the original `n_lines` and `n_dropped` for each row.

    Lines are compared after trimming ASCII whitespace and ASCII-lowercasing. A line with at least `min_length`
    code points that appears in at least `min_documents` documents is kept only in the document with the maximum
    `doc_id`, which retains all its occurrences. Remaining lines keep their original text and order.

    A null or empty text counts as one empty line. Rows with the same `doc_id` count as one document. Rows with
    a null `doc_id` do not count toward document frequency and have all frequent lines removed.
    """
    cleaned = _with_dropped_positions(
        docs.select("doc_id", "text"), min_documents, min_length
    )
    return cleaned.select(
        "doc.doc_id",
        _reassemble_text(F.col("doc.text"), F.col("dropped")).alias("text"),
        F.size(_split_lines(F.col("doc.text"))).cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def remove_boilerplate(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Clean `text` as in `drop_repeated_lines`, preserving all columns and dropping documents that become blank."""
    cleaned = _with_dropped_positions(docs, min_documents, min_length)
    cleaned = cleaned.withColumn(
        "rest", _reassemble_text(F.col("doc.text"), F.col("dropped"))
    )
    retained_docs = cleaned.filter(
        F.col("dropped").isNull() | F.col("rest").rlike(r"\S")
    )
    return retained_docs.select(
        F.col("doc").withField("text", F.col("rest")).alias("doc")
    ).select("doc.*")


def _with_dropped_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return each row as a `doc` struct with the positions of its `dropped` lines (null if there are none).

    The aggregation uses only hashes and positions. Text is shuffled at most once, in the final join.
    """
    lines = materialize(
        docs.select("doc_id", "text", *row_key_columns())
        .select(
            "doc_id",
            *ROW_KEY,
            F.posexplode(_split_lines(F.col("text"))).alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE.decode())))
        .filter(F.length("line") >= min_length)
        .select(
            "doc_id",
            *ROW_KEY,
            "position",
            F.unhex(F.md5(ascii_lower(F.col("line")))).alias("line_hash")
        )
    )
    frequent_lines = materialize(
        lines.groupBy("line_hash")
        .agg(
            *map(
                F.expr,
                [
                    "count(DISTINCT doc_id) AS documents",
                    "count(*) AS copies",
                    "max(doc_id) AS keeper",
                ],
            )
        )
        .filter(F.col("documents") >= min_documents)
    )
    dropped_positions = (
        salted_join(
            lines, frequent_lines, "line_hash", count="copies", spread_by="row_print"
        )
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("position").alias("dropped"))
    )
    return docs.select(F.struct("*").alias("doc"), *row_key_columns()).join(
        dropped_positions.hint("shuffle_hash"), ROW_KEY, "left"
    )


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _reassemble_text(text: Column, dropped_positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return F.when(dropped_positions.isNull(), F.coalesce(text, F.lit(""))).otherwise(
        let(_split_lines(text), join_remaining_lines)
    )

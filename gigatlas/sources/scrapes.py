"""Read and parse the scraper's CSV files.

Spark's CSV reader doesn't expose a record's position in its file, fails the whole job on a record
with very many fields, and reads a file with quoted line breaks in a single task. Files are
therefore read as text lines, with parallelism that scales with their size. Two regexes determine
whether each line ends inside quotes, one for each possible start state (outside or inside quotes).
Propagating that state within each task's block, and then across blocks, gives the record
boundaries. Only the lines of multiline records are shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigatlas import schemas
from gigatlas.operators.frames import with_sql_columns
from gigatlas.operators.lookups import join_lookup
from gigatlas.operators.ranks import running_totals
from gigatlas.sources.scratch import materialise

FIELDS = tuple(schemas.POSTING_FIELDS)
# An unclosed quote turns the rest of the file into one record, which is too large for a single row.
MAX_RECORD_BYTES = 16 << 20

# The only formats accepted for numeric and boolean values.
_TYPE_PATTERNS = {
    "double": r"^-?[0-9]+(\.[0-9]+)?\z",
    "boolean": r"(?i)^(true|false)\z",
}
# A quote is special only at the start of a field.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'^(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_BLOCK_KEYS = ["file", "block"]
# For each block start state: whether a line starts inside quotes, and the running record count.
_QUOTE_STATE_COLUMNS = {
    "from_outside": "boolean",
    "from_inside": "boolean",
    "begun_outside": "bigint",
    "begun_inside": "bigint",
}


def _cast_field_sql(name: str, position: int) -> str:
    """Build SQL to cast a field to its type; invalid values like ``$25`` or ``yes`` become null."""
    value_sql = f"nullif(get(fields, {position}), '')"
    dtype = schemas.POSTING_FIELDS[name]
    if dtype == "string":
        return f"{value_sql} AS {name}"
    return f"CASE WHEN {value_sql} RLIKE r'{_TYPE_PATTERNS[dtype]}' THEN {dtype}({value_sql}) END AS {name}"


def _with_block_quote_state(blocks: DataFrame, window: str) -> DataFrame:
    """Add ``starts_inside``, which indicates whether each block of a file starts inside quotes.

    ``opens`` is true if a block ends inside quotes when it starts outside them, and ``keeps`` if it
    ends inside when it starts inside. Each block thus sets, preserves or toggles the quote state.
    """
    over_preceding = f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_parity = with_sql_columns(
        blocks, flipped=f"count_if(opens AND NOT keeps) {over_preceding} % 2 = 1"
    )
    base_state_sql = (
        f"last(if(opens = keeps, opens <> flipped, NULL), true) {over_preceding}"
    )
    return with_sql_columns(
        with_parity, starts_inside=f"nvl({base_state_sql}, false) <> flipped"
    )


def _propagate_quote_state(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Propagate quote state through each block's lines in one pass, for both block start states."""
    block_key = None
    for batch in batches:
        flags = [np.asarray(batch[name]) for name in ("opens", "keeps", "has_text")]
        in_quotes, record_counts = (
            np.empty((2, batch.num_rows), dtype) for dtype in (bool, np.int64)
        )
        key_codes = [batch[name].dictionary_encode().indices for name in _BLOCK_KEYS]
        block_starts = np.flatnonzero(np.diff(key_codes, prepend=-1).any(axis=0))
        for start, end in pairwise([*block_starts, batch.num_rows]):
            if block_key != (
                block_key := [batch[name][start].as_py() for name in _BLOCK_KEYS]
            ):
                state = np.array([[False], [True]])
                count_offset = 0
            opens, keeps, has_text = (flag[start:end] for flag in flags)
            flipped = np.logical_xor.accumulate(opens & ~keeps)
            last_reset = np.maximum.accumulate(
                np.where(opens == keeps, np.arange(end - start), -1)
            )
            end_states = (
                np.where(last_reset < 0, state, (opens ^ flipped)[last_reset]) ^ flipped
            )
            in_quotes[:, start:end] = start_states = np.hstack(
                [state, end_states[:, :-1]]
            )
            record_counts[:, start:end] = counts = count_offset + np.cumsum(
                ~start_states & has_text, axis=1
            )
            state = end_states[:, -1:]
            count_offset = counts[:, -1:]
        yield pa.record_batch(
            [*batch.columns, *in_quotes, *record_counts],
            [*batch.column_names, *_QUOTE_STATE_COLUMNS],
        )


def _lines_with_quote_state(text_df: DataFrame, file_sql: str) -> DataFrame:
    """Return each line with its quote state and running record count per block start state."""
    lines = text_df.selectExpr(
        f"{file_sql} AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_id",
        "value AS line",
        f"contains(value, '\"') AND value RLIKE r'{_UNCLOSED_QUOTE_PATTERN}' AS opens",
        f"NOT contains(value, '\"') OR ('\"' || value) RLIKE r'{_UNCLOSED_QUOTE_PATTERN}' AS keeps",
        "value NOT IN ('', '\\r') AS has_text",
    )
    return lines.mapInArrow(
        _propagate_quote_state,
        schemas.to_ddl(dict(lines.dtypes) | _QUOTE_STATE_COLUMNS),
    )


def _block_start_states(lines: DataFrame) -> DataFrame:
    """Return each block's initial quote state and its per-file and global record offsets."""
    end_state_exprs = {
        "opens": "if(from_outside, keeps, opens)",
        "keeps": "if(from_inside, keeps, opens)",
        "begun_outside": "begun_outside",
        "begun_inside": "begun_inside",
    }
    blocks = lines.groupBy(*_BLOCK_KEYS).agg(
        *(
            F.expr(f"max_by({expr}, line_id)").alias(name)
            for name, expr in end_state_exprs.items()
        )
    )
    file_window = "PARTITION BY file ORDER BY block"
    record_count_sql = "if(starts_inside, begun_inside, begun_outside)"
    block_counts = _with_block_quote_state(blocks, file_window).selectExpr(
        "struct(file, block) AS place",
        "starts_inside",
        f"{record_count_sql} AS n",
        f"sum({record_count_sql}) OVER ({file_window}) - {record_count_sql} AS n_in_file",
    )
    totals = running_totals(materialise(block_counts, "blocks"), [], "place")
    return totals.select("place.*", "starts_inside", "n_in_file", "n_below")


def _joined(fragments: DataFrame, record_keys: list[str]) -> DataFrame:
    """Concatenate each record's lines into one ``line``, unless oversized (``is_endless``)."""
    is_oversized = F.sum(F.octet_length("line") + 1) > MAX_RECORD_BYTES
    oversized = (
        fragments.groupBy("seq")
        .agg(is_oversized.alias("is_endless"))
        .filter("is_endless")
    )
    record_text = F.expr(
        "array_join(sort_array(collect_list(struct(line_id, line))).line, '\\n')"
    )
    return (
        join_lookup(fragments, oversized, ["seq"], "left", spread_by="line_id")
        .groupBy(*record_keys, F.expr("if(is_endless, line_id, NULL) AS lone_line"))
        .agg(record_text.alias("line"))
        .selectExpr(*record_keys, "line", "lone_line IS NOT NULL AS is_endless")
    )


def _parse_numbered_records(text_df: DataFrame, file_sql: str) -> DataFrame:
    """Parse lines into typed records with a per-file ``record_no`` and a global ``seq``."""
    lines = materialise(_lines_with_quote_state(text_df, file_sql), "lines")
    record_count_sql = "if(starts_inside, begun_inside, begun_outside)"
    numbered_lines = with_sql_columns(
        join_lookup(
            lines, _block_start_states(lines), _BLOCK_KEYS, spread_by="line_id"
        ),
        record_no=f"n_in_file + {record_count_sql} - 1",
        seq=f"n_below + {record_count_sql} - 1",
        is_part="opens OR if(starts_inside, from_inside, from_outside)",
    ).filter("record_no > 0")

    record_keys = ["file", "record_no", "seq"]
    single_line_records = numbered_lines.filter("NOT is_part AND has_text").selectExpr(
        *record_keys, "line", "false"
    )
    records = _joined(numbered_lines.filter("is_part"), record_keys).union(
        single_line_records
    )

    # A record ends outside quotes, so a trailing CR is part of its line ending.
    raw_record_sql = "if(endswith(line, '\\r'), left(line, length(line) - 1), line)"
    fields_sql = (
        f"""regexp_extract_all(raw_record || ',', r'(?s)({_FIELD_PATTERN}|".*),', 1)"""
    )
    unescape_sql = f"""replace(regexp_replace(field, r'^"({_QUOTED_TEXT_PATTERN})"?', '$1'), '""', '"')"""
    unquoted_fields_sql = f"transform({fields_sql}, field -> if(startswith(field, '\"'), {unescape_sql}, field))"
    parsed = with_sql_columns(
        with_sql_columns(records, raw_record=raw_record_sql),
        fields=f"if(contains(raw_record, '\"'), {unquoted_fields_sql}, split(raw_record, ','))",
    )
    return parsed.selectExpr(
        *record_keys,
        *(_cast_field_sql(name, position) for position, name in enumerate(FIELDS)),
        f"is_endless OR size(fields) > {len(FIELDS)} AS rejected",
        "raw_record",
    )


def land_files(scrape_files: DataFrame, landing_dir: str) -> None:
    """Write each delivered file's text to ``landing_dir/file_id=<id>``."""
    num_partitions = scrape_files.sparkSession.sparkContext.defaultParallelism
    contents = scrape_files.selectExpr("file_id", "coalesce(csv_text, '') AS csv_text")
    contents.repartition(num_partitions, "file_id").write.mode("overwrite").partitionBy(
        "file_id"
    ).text(landing_dir)


def read_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the records written by :func:`land_files`, with ``file_id``, ``record_no`` and ``seq``.

    Records with too few fields are padded with nulls. Records with too many are marked
    ``rejected``, since their values can't be mapped to columns, and keep their ``raw_record``. If a
    record's quotes stay open for more than ``MAX_RECORD_BYTES``, each of its lines is rejected as a
    separate row.
    """
    text_df = spark.read.text(landing_dir, lineSep="\n")
    file_id_sql = "bigint(file_id)" if "file_id" in text_df.columns else "bigint(NULL)"
    return _parse_numbered_records(text_df, file_id_sql).withColumnRenamed(
        "file", "file_id"
    )


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return the typed records that fit the eight-column schema."""
    return records.filter("NOT rejected").select("file_id", "record_no", *FIELDS)


def get_quarantined_records(records: DataFrame) -> DataFrame:
    """Return the raw text of rejected records for manual review."""
    return records.filter("rejected").select("file_id", "record_no", "raw_record")


def to_raw_postings(records: DataFrame) -> DataFrame:
    """Convert the accepted records to raw postings."""
    return records.filter("NOT rejected").select("seq", *FIELDS)


def read_postings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw postings from a CSV file or directory, dropping records with too many fields.

    ``seq`` is ordered by file name, then record position. Large files are split across tasks.
    """
    lines = spark.read.text(path, lineSep="\n")
    return to_raw_postings(_parse_numbered_records(lines, "_metadata.file_path"))

"""Per-document text statistics, computed row by row with built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_marts.frames import unique_column_name
from telemetry_marts.llm.columns import let, index_range, text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
WINDOW_WORDS = 5


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add the following counts as long columns. All are 0 for null, empty or blank text.

    - ``n_words``: words delimited by ASCII whitespace; ``word_chars``: their total code points.
    - ``n_symbols``: characters in ``#*$%&|<>``; ``n_capitals``: uppercase letters.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a five-word window that occurs more than once in the text.
    - ``n_doubled_words``: words equal to the previous word.
    """
    stats_col = unique_column_name(documents, "statistics")
    stats_df = documents.withColumn(stats_col, _compute_statistics(text_or_empty()))
    stat_names = stats_df.schema[stats_col].dataType.names
    return stats_df.withColumns(
        {n: F.col(stats_col)[n].cast("long") for n in stat_names}
    ).drop(stats_col)


def _compute_statistics(text: Column) -> Column:
    def build_stats(words: Column, lines: Column) -> Column:
        doubled_words = F.filter(words, lambda word, i: word == F.get(words, i - 1))
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.concat_ws("", words)).alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
            F.regexp_count(text, F.lit(UPPERCASE_PATTERN)).alias("n_capitals"),
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            let(_repeated_window_starts(words), _count_covered_words).alias(
                "n_repeat_words"
            ),
            F.size(doubled_words).alias("n_doubled_words"),
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words, lambda words: let(all_lines, lambda lines: build_stats(words, lines))
    )


def _repeated_window_starts(words: Column) -> Column:
    """Return the start indices, in ascending order, of word windows that occur more than once.

    Each window's hash (high bits) and start (low bits) are packed into a long, so sorting finds
    candidates cheaply. Only those are compared by text, so hash collisions cannot affect the result.
    """

    def get_window(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, WINDOW_WORDS)),
        ]

    def pack_window(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_window(start)), 32) + start

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    packed_windows = F.transform(
        index_range(F.size(words) - WINDOW_WORDS + 1), pack_window
    )
    candidates = _filter_duplicate_keys(
        packed_windows, lambda packed: F.shiftright(packed, 32)
    )
    repeated = _filter_duplicate_keys(
        F.transform(candidates, unpack_window), lambda x: x["words"]
    )
    return F.sort_array(repeated["start"])


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose key is not unique. The key must be a prefix of their sort order."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def key_at(index: Column) -> Column:
            return key(F.get(sorted_values, index))

        return F.filter(
            sorted_values,
            lambda x, i: (key(x) == key_at(i - 1)) | (key(x) == key_at(i + 1)),
        )

    return let(F.sort_array(values), keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    word_counts = F.transform(
        starts, lambda x, i: F.least(F.get(starts, i + 1) - x, F.lit(WINDOW_WORDS))
    )
    return F.aggregate(word_counts, F.lit(0), lambda total, count: total + count)

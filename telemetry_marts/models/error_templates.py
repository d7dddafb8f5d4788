"""Mine templates that group error messages by cause, without hand-written masking rules.

Two things are inferred from the messages themselves:

* Which words of a line are variable. Across distinct lines with the same word count, a template's
  constant words have similar frequencies at their positions, while variable words are much rarer.
* Which lines state a cause. Such a line comes first in most of the messages that contain it; stack
  trace frames rarely do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_marts.frames import materialize, union_by_name
from telemetry_marts.functions.rules import statement_failed
from telemetry_marts.functions.text import normalize_whitespace
from telemetry_marts.functions.values import sum_columns
from telemetry_marts.operators.joins import lookup_join
from telemetry_marts.sources.events import deduplicate_runs, deduplicate_statements
from telemetry_marts.sources.feeds import Source, read_feed

WILDCARD = "<*>"

# Preserve quotes, brackets and punctuation around a variable word to keep templates readable.
_WRAPPED_WORD_PATTERN = r"""\A(['"(\[]*+)(?s:.*[^'")\]:,;])?(['")\]:,;]*+)\z"""

# A word is variable if the median support in its line is at least this many times its own.
RARITY_THRESHOLD = 3


def error_template_mining(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per mined template, counting the runs, statements and clusters reporting it.

    A cluster's message is included only if its state is exactly 'ERROR', matching the dashboard.
    """
    runs = read_feed(spark, source, "raw_job_history").filter(
        "error_message IS NOT NULL"
    )
    statements = read_feed(spark, source, "raw_query_history").filter(
        statement_failed()
    )
    clusters = read_feed(spark, source, "raw_clusters").filter("state = 'ERROR'")
    errors = union_by_name(
        [
            deduplicate_runs(runs, "error_message"),
            deduplicate_statements(statements, "error_message"),
            clusters.selectExpr("cluster_id", "state_message AS error_message"),
        ]
    )
    messages = materialize(
        errors.filter("error_message IS NOT NULL")
        .groupBy("error_message")
        .agg(
            F.count("*").alias("occurrences"),
            F.count("run_id").alias("runs"),
            F.count("query_id").alias("statements"),
            F.count("cluster_id").alias("clusters"),
        )
    )
    shortest_message = F.min(F.struct(F.length("error_message"), "error_message"))[
        "error_message"
    ]
    return (
        with_templates(messages, "error_message")
        .groupBy("template")
        .agg(
            *sum_columns("occurrences", "runs", "statements", "clusters"),
            F.count("*").alias("distinct_messages"),
            shortest_message.alias("example_message"),
        )
    )


def with_templates(messages: DataFrame, text_col: str) -> DataFrame:
    """Add the mined ``template`` column, which is '' for messages with no cause line.

    The values of ``text_col`` must be distinct and non-null.
    """
    keyed = messages.withColumn("message_key", _digest(text_col))
    exploded_lines = F.posexplode(F.split(F.lower(text_col), "\n")).alias(
        "line_no", "line"
    )
    lines = materialize(
        keyed.select("message_key", exploded_lines)
        .withColumn("line", normalize_whitespace("line"))
        .filter("line != ''")
        .withColumn("line_key", _digest("line"))
    )
    line_templates = materialize(
        _mine_line_templates(lines.select("line_key", "line").distinct())
    )
    first_line_no = F.min("line_no").over(Window.partitionBy("message_key"))
    templated_lines = materialize(
        lookup_join(lines, line_templates, ["line_key"], spread_by="message_key")
        .groupBy("message_key", "line_template")
        .agg(F.min("line_no").alias("line_no"))
        .withColumn("opens", F.col("line_no") == first_line_no)
    )
    cause_templates = (
        templated_lines.groupBy("line_template")
        .agg(F.expr("2 * count_if(opens) >= count(*) AS is_cause"))
        .filter("is_cause")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_template")))
    templates = (
        lookup_join(
            templated_lines, cause_templates, ["line_template"], spread_by="message_key"
        )
        .groupBy("message_key")
        .agg(F.array_join(sorted_lines["line_template"], "\n").alias("template"))
    )
    return (
        keyed.join(templates, "message_key", "left")
        .drop("message_key")
        .fillna({"template": ""})
    )


def _mine_line_templates(lines: DataFrame) -> DataFrame:
    """Build a template for each distinct line by replacing its variable words with wildcards."""
    word_keys = ("word_count", "position", "word")
    words = lines.withColumn("words", F.split("line", " ")).selectExpr(
        "line_key", "size(words) AS word_count", "posexplode(words) AS (position, word)"
    )
    frequent_words = materialize(
        words.groupBy(*word_keys)
        .agg(F.count("*").alias("support"))
        .filter("support > 1")
    )

    def mask_word(word: Column) -> Column:
        is_constant = word["support"] * RARITY_THRESHOLD > F.col("typical")
        masked = F.regexp_replace(
            word["word"], _WRAPPED_WORD_PATTERN, f"$1{WILDCARD}$2"
        )
        return F.when(is_constant, word["word"]).otherwise(masked)

    median_support = F.expr("sort_array(words.support)[int(size(words) div 2)]")
    return (
        lookup_join(words, frequent_words, word_keys, spread_by="line_key", how="left")
        .fillna({"support": 1})
        .groupBy("line_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "word", "support"))).alias(
                "words"
            )
        )
        # A generator evaluates the median once per line; inlining would recompute it per word.
        .withColumn("typical", F.explode(F.array(median_support)))
        .select(
            "line_key",
            F.array_join(F.transform("words", mask_word), " ").alias("line_template"),
        )
    )


def _digest(text_col: str) -> Column:
    """Hash a text column into a compact, fixed-length key."""
    return F.unhex(F.sha1(text_col))

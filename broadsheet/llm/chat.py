r"""Split conversations into training windows within a token budget, using only built-in Spark expressions.

A turn is rendered as ``<turn role>\ntext</turn>\n``. Within the text, ``<turn`` and ``</turn`` are escaped with a
backslash after the bracket (one more if already escaped), so markers are unambiguous and other text is unchanged.

Prefix sums of token counts split a conversation into the longest spans of whole turns that fit.
Every window starts with the system turn, if the conversation opens with one, and repeats the last few turns
before its span. Repeated turns are masked from the loss, so each assistant text is a target exactly once.

Short conversations are shuffled once. Very long ones are ranked with a distributed sort and
formatted in sections, each with its own copy of the system turn and the history it needs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.evaluation import once
from broadsheet.llm.corpus import text_or_empty
from broadsheet.operators.joins import broadcast_if_small, join_null_safe, union_all
from broadsheet.operators.ordered import running_total
from broadsheet.session import materialize, scratch_space

MARKER_TOKENS = 4
TURNS_PER_SECTION = 1024
_END_OF_TURN = "</turn>\n"


@dataclass(frozen=True)
class TokenBudget:
    """The token limit per window and the limits on repeated history within it."""

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384


def format_chats(
    conversations: DataFrame,
    budget: TokenBudget = TokenBudget(),
    tokens: Column | None = None,
    section_turns: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Format ``conversations (conv_id, turn, role, text)`` as one row per training window.

    Returns ``conv_id``, ``first_turn`` (zero-based rank of the first new turn), ``n_repeated`` (context turns before
    it), ``n_tokens``, ``over_budget``, ``text`` and ``loss_spans`` (zero-based ``start`` and ``length`` of each target,
    in code points). ``tokens`` is the per-row token count expression; the default counts words and symbols.

    A null text or role is treated as empty. Null turns sort last; ties and duplicates are kept, ordered by role
    and then by the MD5 of the text. Rows with a null ``conv_id`` form one conversation. Text is never truncated:
    a turn that exceeds the budget gets its own window, flagged ``over_budget``. Empty input returns no rows.
    """
    return union_all(format_in_parts(conversations, budget, tokens, section_turns))


def format_in_parts(
    conversations: DataFrame,
    budget: TokenBudget = TokenBudget(),
    tokens: Column | None = None,
    section_turns: int = TURNS_PER_SECTION,
) -> list[DataFrame]:
    """Return the :func:`format_chats` output in parts: single-section conversations, then any multi-section ones.

    The first part is partitioned by ``conv_id``, so grouping it by conversation needs no further shuffle.
    """
    if not 0 <= budget.history_turns < section_turns:
        raise ValueError("A section must be longer than the history.")
    if tokens is None:
        tokens = F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+|\S"))
    turns = conversations.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty(),
        (F.greatest(tokens, F.lit(0)).cast("long") + MARKER_TOKENS).alias("tokens"),
    )
    turn_counts = turns.groupBy("conv_id").count()
    long_ids = materialize(
        turn_counts.filter(F.col("count") > section_turns).drop("count"),
        "long-conversations",
    )
    if long_ids.isEmpty():
        return [_format_sections(_assign_single_section(turns), budget, section_turns)]

    long_ids = broadcast_if_small(long_ids)
    parts = [
        _assign_single_section(
            join_null_safe(turns, long_ids, ["conv_id"], "left_anti")
        ),
        _assign_sections(
            join_null_safe(turns, long_ids, ["conv_id"], "left_semi"),
            section_turns,
            budget.history_turns,
        ),
    ]
    return [_format_sections(part, budget, section_turns) for part in parts]


def parse_turns(text: Column) -> Column:
    """Parse a window's text back into the original ``(role, text)`` of each turn."""
    segments = F.filter(F.split(text, _END_OF_TURN), lambda segment: segment != "")
    return F.transform(
        segments,
        lambda segment: F.struct(
            F.url_decode(F.regexp_extract(segment, "^<turn ([^>]*)>", 1)).alias("role"),
            unescape(F.substr(segment, F.instr(segment, "\n") + 1)).alias("text"),
        ),
    )


def extract_loss_targets(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span in a window."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(text, span["start"] + 1, span["length"])),
    )


def escape(text: Column) -> Column:
    """Escape substrings of ``text`` that could be parsed as turn markers."""
    return F.regexp_replace(text, r"<(?=\\*/?turn)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"<\\(?=\\*/?turn)", "<")


def _with_order(turns: DataFrame) -> DataFrame:
    sort_key = F.struct(
        F.isnull("turn").alias("unnumbered"), "turn", "role", F.md5("text").alias("md5")
    )
    return turns.withColumn("order", sort_key)


def _assign_single_section(turns: DataFrame) -> DataFrame:
    """Like :func:`_assign_sections`, but for conversations that fit in one section.

    Hashes do not compress, so the sort key is computed after the shuffle.
    """
    section_cols = {
        "section": F.lit(0).cast("long"),
        "handed_on": F.lit(False),
        "may_open": F.lit(True),
    }
    return _with_order(turns.repartition("conv_id")).withColumns(section_cols)


def _assign_sections(turns: DataFrame, size: int, history_turns: int) -> DataFrame:
    """Add ``order`` and ``section``. Turns that a later section needs are copied into it and flagged ``handed_on``.

    If ``may_open`` is true on a section's first row, that row is the conversation's first turn.
    """
    with scratch_space(turns.sparkSession) as store:
        # A unique row id lets range partitioning split even a run of identical rows.
        rows = _with_order(turns).withColumn("serial", F.monotonically_increasing_id())
        partitioned = store(rows, "turns").repartitionByRange(
            "conv_id", "order", "serial"
        )
        blocks = materialize(
            partitioned.withColumn("block", F.spark_partition_id()), "sorted-turns"
        )
    ranked = running_total(
        blocks, ["conv_id"], F.col("block"), ["order", "serial"], F.lit(1)
    )

    rank = F.col("before")
    base_section = F.expr(f"before DIV {size}")
    last_section = F.expr(f"(total - 1) DIV {size}")
    is_system = (rank == 0) & (F.col("role") == "system")
    copy_until = F.when(is_system, last_section).otherwise(
        F.least(F.expr(f"(before + {history_turns}) DIV {size}"), last_section)
    )
    replicated = ranked.withColumn(
        "section", F.explode(F.sequence(base_section, copy_until))
    )
    return replicated.withColumns(
        {"handed_on": F.col("section") > base_section, "may_open": rank == 0}
    )


def _format_sections(
    turns: DataFrame, budget: TokenBudget, section_turns: int
) -> DataFrame:
    running_window = (
        Window.partitionBy("conv_id", "section")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sections = (
        turns.withColumn("end", F.sum("tokens").over(running_window))
        .groupBy("conv_id", "section")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("end", "tokens", "may_open", "role", "text"))
            ).alias("turns"),
            F.count_if("handed_on").cast("int").alias("n_handed_on"),
        )
        .withColumn(
            "n_system", F.expr("int(turns[0].may_open AND turns[0].role = 'system')")
        )
        .withColumn("sums", once(F.array_prepend("turns.end", F.lit(0).cast("long"))))
        .withColumn("spans", once(_compute_window_spans(budget)))
    )
    windows = sections.select(
        "conv_id", "section", "n_handed_on", F.inline(_build_windows())
    )
    n_tokens = F.aggregate(
        "turns.tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return windows.select(
        "conv_id",
        (
            F.col("section") * section_turns + F.col("first") - F.col("n_handed_on")
        ).alias("first_turn"),
        "n_repeated",
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.tokens).alias("over_budget"),
        F.inline(F.array(_render_window(F.col("turns"), F.col("n_repeated")))),
    )


def _compute_window_spans(budget: TokenBudget) -> Column:
    """Return the indices of the ``history`` start and the ``first`` new turn for each window in a section."""
    offsets = F.col("sums")
    n_system = F.col("n_system")
    capacity = budget.tokens - offsets[n_system]

    def start_span(index: Column) -> Column:
        def fits_budget(start: Column) -> Column:
            return (offsets[index] - offsets[start] <= budget.history_tokens) & (
                offsets[index + 1] - offsets[start] <= capacity
            )

        candidate_starts = F.sequence(
            F.greatest(index - budget.history_turns, F.lit(0)), index
        )
        history_start = F.greatest(
            F.coalesce(F.array_min(F.filter(candidate_starts, fits_budget)), index),
            n_system,
        )
        return F.struct(history_start.alias("history"), index.alias("first"))

    def update_spans(spans: Column, index: Column) -> Column:
        overflows = (index > n_system) & (
            offsets[index + 1] - offsets[F.element_at(spans, -1)["history"]] > capacity
        )
        return F.when(
            (F.size(spans) == 0) | overflows, F.array_append(spans, start_span(index))
        ).otherwise(spans)

    new_turn_indices = F.sequence("n_handed_on", F.size("turns") - 1)
    return F.aggregate(
        new_turn_indices,
        F.array().cast("array<struct<history: int, first: int>>"),
        update_spans,
    )


def _build_windows() -> Column:
    turns = F.col("turns")
    spans = F.col("spans")
    n_system = F.col("n_system")

    def build_window(span: Column, index: Column) -> Column:
        stop = F.coalesce(F.get(spans, index + 1)["first"], F.size(turns))
        window_turns = F.concat(
            F.slice(turns, 1, n_system),
            F.slice(turns, span["history"] + 1, stop - span["history"]),
        )
        n_repeated = n_system + span["first"] - span["history"]
        return F.struct(
            span["first"].alias("first"),
            n_repeated.alias("n_repeated"),
            window_turns.alias("turns"),
        )

    return F.transform(spans, build_window)


def _render_window(turns: Column, n_repeated: Column) -> Column:
    def render_turn(turn: Column, index: Column) -> Column:
        return F.struct(
            F.concat(F.lit("<turn "), F.url_encode(turn["role"]), F.lit(">\n")).alias(
                "head"
            ),
            escape(turn["text"]).alias("body"),
            ((turn["role"] == "assistant") & (index >= n_repeated)).alias("is_target"),
        )

    def append_turn(acc: Column, turn: Column) -> Column:
        text, spans = acc["text"], acc["loss_spans"]
        start = F.length(text) + F.length(turn["head"])
        span = F.struct(start.alias("start"), F.length(turn["body"]).alias("length"))
        return F.struct(
            F.concat(text, turn["head"], turn["body"], F.lit(_END_OF_TURN)).alias(
                "text"
            ),
            F.when(turn["is_target"], F.array_append(spans, span))
            .otherwise(spans)
            .alias("loss_spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    empty_window = F.struct(F.lit("").alias("text"), empty_spans.alias("loss_spans"))
    return F.aggregate(F.transform(turns, render_turn), empty_window, append_turn)

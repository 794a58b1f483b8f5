"""Format chat logs as training texts in Spark SQL, dropping intermediate conversation snapshots.

A service that logs the full history with every request stores a conversation once per exchange.
A rolling hash over the turns identifies every prefix of every conversation, and an anti-join of
full conversations against proper prefixes leaves the maximal ones. Only those are rendered.

A prefix hash is the sum of the hashes of its numbered turns, in two independent 64-bit lanes. Sums
can be computed in slices, so a very long conversation is gathered in one task only for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.core import running
from skyledger.llm.core.documents import text_or_empty
from skyledger.llm.core.staging import Staging
from skyledger.operators.joins import join_lookup

TURNS_PER_SLICE = 1024
UNKNOWN_ROLE = "unknown"

_NULL_TURN_SENTINEL = (1 << 63) - 1
_HASH_LANES = ("low", "high")
_TURN_KEYS = ["conv_id", "turn", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``before_role + role + after_role + text + after_text``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    asking_role: str = "user"
    system_role: str = "system"

    @property
    def markers(self) -> list[str]:
        """The start-of-turn and end-of-turn markers, stripped of surrounding whitespace."""
        return [marker.strip() for marker in (self.before_role, self.after_text)]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_characters: int | None = None,
    turns_per_slice: int = TURNS_PER_SLICE,
) -> DataFrame:
    """Render the conversations that are not a prefix of another conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turn
    numbers are used only for ordering. Identical conversations are deduplicated to the smallest id.

    Returns one row per conversation, regardless of length: ``conv_id``, ``part`` (0), ``n_turns``,
    ``n_copies``, ``text`` and ``loss_spans``. The spans cover the trained role's text and its
    end-of-turn marker, as zero-based, end-exclusive code point offsets. To prevent turn injection,
    a template marker inside a role or text has its first character percent-encoded; ``n_escaped``
    counts the affected turns.

    If ``part_characters`` is set, a new ``part`` starts at the first user turn after each multiple
    of that many text characters, and repeats the leading system turns. Exchanges are never split.

    Duplicate rows count once. Distinct turns with the same number are all kept, ordered by hash,
    and turns with a null number sort last. Null text is treated as empty, a null role becomes
    ``UNKNOWN_ROLE``, and rows with a null ``conv_id`` are dropped. Empty input returns an empty
    DataFrame. ``turns_per_slice`` parallelizes the hashing of long conversations and does not
    affect the result.
    """
    cleaned = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_NULL_TURN_SENTINEL)).alias(
            "turn"
        ),
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        text_or_empty().alias("text"),
    )
    cleaned = cleaned.withColumn(
        "digest", F.unhex(F.sha2(F.concat(F.sha2("role", 256), "text"), 256))
    )
    prefixes = _with_prefix_hashes(
        cleaned.select(*_TURN_KEYS).distinct(), turns_per_slice
    )

    role = _escape_markers("role", [*template.markers, template.after_role]).alias(
        "role"
    )
    text = _escape_markers("text", template.markers).alias("text")
    is_escaped = ((role != F.col("role")) | (text != F.col("text"))).alias("escaped")
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "digest", role, text, is_escaped))
    )
    if part_characters is None:
        default_part = F.lit(0).cast("long").alias("part")
        parts = cleaned.groupBy("conv_id").agg(
            default_part, sorted_turns.alias("turns")
        )
    else:
        with_parts = join_lookup(
            cleaned, _parts(cleaned, template, part_characters), _TURN_KEYS, "digest"
        )
        parts = with_parts.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))
    return parts.join(_find_maximal_conversations(prefixes), "conv_id").select(
        "conv_id",
        "part",
        "n_turns",
        "n_copies",
        _render_conversation(template).alias("text"),
        _loss_spans(template).alias("loss_spans"),
        F.size(F.filter("turns", lambda turn: turn["escaped"])).alias("n_escaped"),
    )


def _escape_markers(column_name: str, markers: list[str]) -> Column:
    text = F.col(column_name)
    for marker in filter(None, markers):
        encoded = "".join(f"%{byte:02X}" for byte in marker[0].encode())
        text = F.replace(text, F.lit(marker), F.lit(encoded + marker[1:]))
    return text


def _parts(turns: DataFrame, template: ChatTemplate, part_characters: int) -> DataFrame:
    """Return one row per turn and ``part`` it appears in. Text is dropped before windowing."""
    role = F.col("role")
    conv_window = Window.partitionBy("conv_id")
    running_window = conv_window.orderBy("turn", "digest")
    chars_before = F.sum("length").over(running_window) - F.col("length")
    is_user_turn = role == template.asking_role
    can_start_part = is_user_turn & (F.count_if(is_user_turn).over(running_window) > 1)
    all_parts = F.sequence(F.lit(0), F.max("part").over(conv_window))
    return (
        turns.select(*_TURN_KEYS, role, F.length("text").alias("length"))
        .distinct()
        .withColumn(
            "opening", F.bool_and(role == template.system_role).over(running_window)
        )
        .withColumn(
            "stretch", F.when(can_start_part, F.floor(chars_before / part_characters))
        )
        .withColumn("stretch", F.zeroifnull(F.max("stretch").over(running_window)))
        .withColumn(
            "part", F.dense_rank().over(conv_window.orderBy("stretch")).cast("long") - 1
        )
        .withColumn(
            "parts", F.when(F.col("opening"), all_parts).otherwise(F.array("part"))
        )
        .select(*_TURN_KEYS, F.explode("parts").alias("part"))
    )


def _with_prefix_hashes(turns: DataFrame, turns_per_slice: int) -> DataFrame:
    """Add each turn's inclusive ``prefix`` and exclusive ``previous`` prefix (length and hash)."""
    staging = Staging("chat")
    order_cols = ["turn", "digest"]
    null_turn_bucket = F.when(
        F.col("turn") == _NULL_TURN_SENTINEL, F.substring("digest", 1, 2)
    )
    slice_key = F.struct(
        F.expr(f"turn div {turns_per_slice} AS turns"), null_turn_bucket.alias("rest")
    )

    def add_prefix_sums(df: DataFrame, value_cols: dict[str, Column]) -> DataFrame:
        df = df.withColumns(value_cols)
        totals = running.sum_by_slice(df, "conv_id", list(value_cols))
        return running.with_prefix_sums(df, totals, "conv_id", order_cols)

    sliced = staging.write(turns.withColumn("slice", slice_key))
    numbered = staging.supersede(add_prefix_sums(sliced, {"n_turns": F.lit(1)}))
    lane_hashes = {
        lane: F.xxhash64(F.lit(lane), "n_turns_before", "digest").cast("decimal(20, 0)")
        for lane in _HASH_LANES
    }
    sums_before = {name: F.col(f"{name}_before") for name in ("n_turns", *_HASH_LANES)}
    previous = F.struct(*[total.alias(name) for name, total in sums_before.items()])
    prefix = F.struct(
        *[(total + F.col(name)).alias(name) for name, total in sums_before.items()]
    )
    hashed = add_prefix_sums(numbered, lane_hashes).withColumns(
        {"previous": previous, "prefix": prefix}
    )
    return staging.supersede(
        hashed.select("conv_id", *order_cols, "previous", "prefix")
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for conversations that no other extends."""
    conversations = (
        prefixes.groupBy("conv_id")
        .agg(F.max("prefix").alias("prefix"))
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    proper_prefixes = prefixes.select(F.col("previous").alias("prefix")).distinct()
    maximal = conversations.join(proper_prefixes, "prefix", "left_anti")
    return maximal.select("conv_id", "prefix.n_turns", "n_copies")


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.before_role), turn["role"], F.lit(template.after_role)
    )


def _render_body(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(turn["text"], F.lit(template.after_text))


def _render_conversation(template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        return F.concat(_render_header(turn, template), _render_body(turn, template))

    return F.array_join(F.transform("turns", render_turn), "")


def _loss_spans(template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(_render_header(turn, template))
        end = start + F.length(_render_body(turn, template))
        with_span = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, with_span).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    initial_value = F.struct(
        F.lit(0).cast("long").alias("length"), empty_spans.alias("spans")
    )
    return F.aggregate(
        "turns", initial_value, accumulate_spans, lambda acc: acc["spans"]
    )

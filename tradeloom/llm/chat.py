"""Format tool-use conversations as canonical JSON, using only DataFrame functions.

A message table has the columns ``conv_id``, ``turn`` (position in the conversation), ``role`` and ``text``. Messages
that call tools also have ``tool_calls``, and tool results have ``tool_call_id``. Both columns are optional.

Calls and results are joined on their key columns alone. Message text is shuffled to the task that writes its record.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.corpus import BROADCAST_BYTES, bind, text_or_empty
from tradeloom.llm.json_schema import matches_schema, parse_json_strict
from tradeloom.operators.joins import join_on, lookup_join
from tradeloom.operators.ordering import add_running_total
from tradeloom.sources.scratch import materialize

TOOL_CALLS_TYPE = (
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)
ROLES = ("system", "user", "assistant", "tool")

_CALL_KEY = ["conv_id", "id"]


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Mapping], turns_per_record: int = 256
) -> DataFrame:
    """Return one row per conversation with ``n_messages``, ``n_calls``, ``n_results``, ``problems`` and ``json``.

    ``tools`` maps each tool name to the JSON Schema of its arguments. Messages are ordered by turn, except that calls
    are topologically sorted by ``depends_on``, and results follow the calling message in that same order. The JSON is
    compact and has sorted keys, so equal conversations produce byte-identical output.

    Invalid data is kept and reported in ``problems``. If several calls or results share an id, the earliest of each
    are linked. An orphan result stays at its original turn. Arguments that aren't valid JSON are kept as a string.
    Identical rows are deduplicated, ties on turn are broken by message hash, null turns sort first, null text is
    treated as empty, and rows with a null ``conv_id`` form one conversation.

    A conversation of up to twice ``turns_per_record`` messages produces one record, regardless of turn numbering. To
    bound task memory, a longer conversation starts a new ``part`` at the first turn after every ``turns_per_record``
    messages. A single turn that exceeds that many messages is split further, ordered by ``piece``.
    """
    prepared = _prepare_messages(messages)
    calls = prepared.select(
        "conv_id", "place", F.posexplode("calls").alias("rank", "call")
    ).select("*", "call.*")
    links = _link_calls_to_results(calls, prepared.filter("id IS NOT NULL"))
    entries = (
        _build_message_entries(prepared.filter("id IS NULL"), tools)
        .unionByName(
            _build_result_entries(prepared.filter("id IS NOT NULL"), links),
            allowMissingColumns=True,
        )
        .unionByName(_find_link_problems(calls, links), allowMissingColumns=True)
    )
    message = F.when(
        F.col("json").isNotNull(),
        F.struct("place", "rank", "json", "n_calls", "n_results"),
    )
    records = (
        _assign_records(entries, prepared, links, turns_per_record)
        .groupBy("conv_id", "part", "piece")
        .agg(
            F.sort_array(F.collect_set(message)).alias("messages"),
            F.collect_set("problems").alias("problems"),
        )
    )
    return records.selectExpr(
        "conv_id",
        "part",
        "piece",
        "bigint(size(messages)) AS n_messages",
        "aggregate(messages.n_calls, 0L, (total, n) -> total + coalesce(n, 0)) AS n_calls",
        "aggregate(messages.n_results, 0L, (total, n) -> total + coalesce(n, 0)) AS n_results",
        "array_sort(array_distinct(flatten(problems))) AS problems",
        """concat('{"messages":[', array_join(messages.json, ','), ']}') AS json""",
    )


def _prepare_messages(messages: DataFrame) -> DataFrame:
    """Normalise messages, deriving the sort key ``place``, the sorted ``calls`` and, for results, the call ``id``."""

    def optional_column(name: str, data_type: str) -> Column:
        return (F.col(name) if name in messages.columns else F.lit(None)).cast(
            data_type
        )

    role = F.col("role").cast("string")
    tool_call_id = optional_column("tool_call_id", "string")
    calls = F.coalesce(
        F.array_compact(optional_column("tool_calls", TOOL_CALLS_TYPE)), F.array()
    )
    tiebreaker = F.shiftrightunsigned(
        F.xxhash64(role, text_or_empty(), calls, tool_call_id), 1
    )
    sort_key = F.struct(
        F.col("turn").cast("long").alias("turn"), tiebreaker.alias("tie")
    )
    return messages.select(
        "conv_id",
        sort_key.alias("place"),
        role.alias("role"),
        text_or_empty().alias("content"),
        bind(calls, _topological_sort).alias("calls"),
        F.when(F.size(calls) == 0, tool_call_id).alias("id"),
    )


def _topological_sort(calls: Column) -> Column:
    """Sort one message's calls level by level with Kahn's algorithm. Calls blocked by a cycle come last."""

    def make_state(done: Column, waiting: Column) -> Column:
        return F.struct(done.alias("done"), waiting.alias("waiting"))

    def process_level(state: Column, _: Column) -> Column:
        def move_ready_calls(waiting_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return F.coalesce(
                    F.arrays_overlap(call.depends_on, waiting_ids), F.lit(False)
                )

            ready = F.filter(state.waiting, lambda call: ~is_blocked(call))
            return make_state(
                F.concat(state.done, ready), F.filter(state.waiting, is_blocked)
            )

        return F.when(
            F.size(state.waiting) > 0, bind(state.waiting["id"], move_ready_calls)
        ).otherwise(state)

    return F.aggregate(
        calls,
        make_state(F.slice(calls, 1, 0), calls),
        process_level,
        lambda s: F.concat(s.done, s.waiting),
    )


def _problem_names(**problems: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in problems.items()))
    )


def _hash_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on the call key. It is unique in ``right``, so hot keys don't fan out and Spark can split skewed partitions."""
    return join_on(left, right.hint("shuffle_hash"), _CALL_KEY, "left", null_safe=True)


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return each call id's first call (``called``), first result (``answered``) and duplicate flag (``reused``)."""
    call = F.struct("place", "rank", "name")
    by_id = calls.filter("id IS NOT NULL").groupBy(*_CALL_KEY)
    by_id = by_id.agg(
        F.min(call).alias("called"), (F.min(call) != F.max(call)).alias("reused")
    )
    return materialize(
        _hash_join(
            by_id, results.groupBy(*_CALL_KEY).agg(F.min("place").alias("answered"))
        ),
        "tool-links",
    )


def _to_sorted_json(**fields: Column) -> Column:
    return F.to_json(
        F.struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "true"},
    )


def _build_message_entries(
    messages: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    def validate_call(call: Column, rank: Column) -> Column:
        def with_arguments(arguments: Column) -> Column:
            checks = (
                F.when(call["name"] == name, matches_schema(arguments, schema))
                for name, schema in tools.items()
            )
            depends_on_later_call = F.exists(
                call.depends_on,
                lambda dep_id: F.array_position("calls.id", dep_id) > rank,
            )
            problems = _problem_names(
                missing_call_id=call.id.isNull(),
                unknown_tool=~F.coalesce(call["name"].isin(list(tools)), F.lit(False)),
                malformed_arguments=arguments.isNull(),
                invalid_arguments=arguments.isNotNull()
                & ~F.coalesce(*checks, F.lit(True)),
                dependency_cycle=depends_on_later_call,
            )
            output_args = F.coalesce(arguments, call.arguments.cast("variant"))
            output_call = F.struct(
                output_args.alias("arguments"),
                call.id.alias("id"),
                call["name"].alias("name"),
            )
            return F.struct(output_call.alias("written"), problems.alias("problems"))

        return bind(parse_json_strict(call.arguments), with_arguments)

    def build_entry(calls: Column) -> Column:
        role = F.col("role")
        message_problems = _problem_names(
            unknown_role=role.isNull() | ~role.isin(*ROLES),
            missing_turn=F.isnull("place.turn"),
            orphan_result=role == "tool",
        )
        json = _to_sorted_json(
            content=F.col("content"),
            role=role,
            tool_calls=F.when(F.size(calls) > 0, calls.written),
        )
        problems = F.concat(message_problems, F.flatten(calls.problems))
        return F.struct(
            json.alias("json"),
            F.size(calls).alias("n_calls"),
            problems.alias("problems"),
        )

    entry_columns = F.inline(
        F.array(bind(F.transform("calls", validate_call), build_entry))
    )
    return messages.select("conv_id", "place", F.lit(-1).alias("rank"), entry_columns)


def _build_result_entries(results: DataFrame, links: DataFrame) -> DataFrame:
    is_linked = F.col("place").eqNullSafe(F.col("answered"))
    problems = _problem_names(
        unknown_role=~F.col("role").eqNullSafe("tool"),
        missing_turn=F.isnull("place.turn"),
        orphan_result=F.isnull("called"),
        duplicate_result=F.col("called").isNotNull() & ~is_linked,
    )
    name = F.when(is_linked, F.col("called.name"))
    return _hash_join(results, links).select(
        "conv_id",
        F.when(is_linked, F.col("called.place"))
        .otherwise(F.col("place"))
        .alias("place"),
        F.when(is_linked, F.col("called.rank")).otherwise(-1).alias("rank"),
        _to_sorted_json(
            content=F.col("content"),
            name=name,
            role=F.col("role"),
            tool_call_id=F.col("id"),
        ).alias("json"),
        is_linked.cast("int").alias("n_results"),
        problems.alias("problems"),
    )


def _find_link_problems(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Return entries that carry no message and only report cross-message validation problems."""
    call_problems = _problem_names(
        missing_result=F.isnull("answered"), duplicate_call_id=F.col("reused")
    )
    deps = _hash_join(
        calls.select(
            "conv_id", "place", F.explode(F.array_compact("depends_on")).alias("id")
        ),
        links,
    )
    dep_problems = _problem_names(
        unmet_dependency=F.isnull("called") | (F.col("called.place") > F.col("place"))
    )
    call_entries = links.select(
        "conv_id", "called.place", call_problems.alias("problems")
    )
    return call_entries.union(deps.select("conv_id", "place", dep_problems)).filter(
        "size(problems) > 0"
    )


def _assign_records(
    entries: DataFrame, prepared: DataFrame, links: DataFrame, turns_per_record: int
) -> DataFrame:
    """Add ``part`` and ``piece``. Both are assigned in ``place`` order, so calls and their results share a record."""
    options = {"null_safe": True, "broadcast_bytes": BROADCAST_BYTES}

    def find_oversized(messages: DataFrame) -> DataFrame:
        sizes = messages.groupBy("conv_id").count()
        return materialize(
            sizes.filter(F.col("count") > 2 * turns_per_record).select("conv_id"),
            "long-conversations",
        )

    candidate_ids = find_oversized(prepared)
    if candidate_ids.isEmpty():
        return entries.withColumns(
            dict.fromkeys(["part", "piece"], F.lit(0).cast("long"))
        )

    # Deduplicate before counting, and count each result at the position of its call.
    candidates = lookup_join(
        prepared, candidate_ids, ["conv_id"], "left_semi", **options
    )
    key = ["conv_id", "place"]
    results = _build_result_entries(candidates.filter("id IS NOT NULL"), links).select(
        *key, "rank"
    )
    non_results = candidates.filter("id IS NULL").select(*key, F.lit(-1))
    messages = materialize(results.union(non_results).distinct(), "message-places")
    counts = (
        lookup_join(
            messages, find_oversized(messages), ["conv_id"], "left_semi", **options
        )
        .groupBy(*key)
        .count()
    )
    counts = counts.selectExpr(*key, "place.turn AS turn", "count AS n")
    counts = add_running_total(counts, ["conv_id"], ["place"], "n", "in_conversation")
    counts = add_running_total(counts, ["conv_id", "turn"], ["place"], "n", "in_turn")
    part = f"(in_conversation - in_turn) DIV {turns_per_record} AS part"
    splits = materialize(
        counts.selectExpr(*key, part, f"(in_turn - n) DIV {turns_per_record} AS piece"),
        "record-cuts",
    )
    return lookup_join(entries, splits, key, key_source=prepared, **options).fillna(
        0, ["part", "piece"]
    )

"""Reconstruct conversation threads from quoted text, using only native DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.scratch import Materializer, keep, scratch
from cabstand.llm.skew import salted_join, collect_salts, with_running_aggregate

QUOTE_PREFIX_PATTERN = r"^(?:[ \t]*+>)++"
# A line such as "On Monday, Kim wrote:" that introduces a quotation.
ATTRIBUTION_PATTERN = r"(?dm)^[^\n]*(?:wrote|writes|said):[ \t]*+\n(?=\s*+>)"

# Minimum fraction of a quote level that a parent must match, so a shared greeting does not cause a false match.
MIN_MATCHED_SHARE = 0.25
MAX_TURNS = 512


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each row of ``messages`` (``message_id``, ``sent_at``, ``role``, ``text``) to its parent message.

    Each quoted paragraph and line votes for the latest earlier message that contains it as unquoted text. Matching
    ignores case, punctuation and line wrapping. A vote has more weight if that message also quotes the next nested
    level. The shallowest quote level with a match determines the parent, so threads survive missing messages.

    Returns ``conversation_id`` (the root message's id), ``turn``, ``depth``, ``message_id``, ``parent_id``,
    ``role`` and ``content`` (the text without quotes or attribution lines). Turns are numbered from 0 by depth and
    then time, so a reply always follows its parent. ``opening``, a hash of the root message, distinguishes
    conversations with null or duplicate ids.

    A message with no matched quotes starts a new conversation; null text produces empty content. Null timestamps
    and ids sort first, ties are broken by id, role and text, and duplicate rows are dropped. Other columns are ignored.
    """
    columns = ["sent_at", "message_id", "role", "text"]
    with scratch(messages.sparkSession) as store:
        sorted_messages = messages.select(*columns).distinct().orderBy(*columns)
        indexed_messages = store(
            sorted_messages.withColumns(
                {
                    "serial": F.monotonically_increasing_id(),
                    "opening": F.xxhash64(*columns),
                }
            )
        )
        parsed_messages = indexed_messages.select(
            "serial", "message_id", "role", _parse_lines(F.col("text")).alias("lines")
        )
        parents = store(_find_parents(store(_hash_passages(parsed_messages)), store))
        with_roots = _find_roots(
            indexed_messages.select("serial").join(parents, "serial", "left"), store
        )
        with_turns = with_running_aggregate(
            with_roots, "root", ["depth", "serial"], F.sum, F.lit(1), store
        )
        parent_ids = indexed_messages.select(
            "serial", F.col("message_id").alias("parent_id")
        )
        root_attributes = indexed_messages.select(
            "serial", F.col("message_id").alias("conversation_id"), "opening"
        )
        with_ids = _join_message_attributes(
            store(_join_message_attributes(store(with_turns), "parent", parent_ids)),
            "root",
            root_attributes,
        )
        return keep(
            with_ids.join(parsed_messages, "serial").select(
                "conversation_id",
                F.coalesce("running", F.lit(0)).alias("turn"),
                "depth",
                "message_id",
                "parent_id",
                "role",
                _unquoted_text().alias("content"),
                "opening",
            )
        )


def format_chats(linked_messages: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Group the output of ``link_replies`` into rows of ``conversation_id``, ``part`` and ordered ``messages``.

    Conversations longer than ``max_turns`` are split into multiple parts to bound row size.
    """
    message = F.struct("turn", "message_id", "parent_id", "role", "content")
    parts = linked_messages.groupBy(
        "conversation_id", "opening", F.floor(F.col("turn") / max_turns).alias("part")
    )
    return parts.agg(F.sort_array(F.collect_list(message)).alias("messages")).drop(
        "opening"
    )


def _parse_lines(text: Column) -> Column:
    def parse_line(line: Column) -> Column:
        depth = F.length(
            F.translate(F.regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), " \t", "")
        )
        return F.struct(depth.alias("depth"), line.alias("text"))

    cleaned_text = F.regexp_replace(
        F.replace(F.coalesce(text, F.lit("")), F.lit("\r\n"), F.lit("\n")),
        ATTRIBUTION_PATTERN,
        "",
    )
    return F.transform(F.split(cleaned_text, "\n"), parse_line)


def _unquoted_text() -> Column:
    unquoted = F.array_join(
        F.filter("lines", lambda line: line["depth"] == 0)["text"], "\n"
    )
    return F.btrim(unquoted, F.lit(" \t\n"))


def _normalised_text_at_depth(depth: Column) -> Column:
    """Normalize lines at quote ``depth`` to lowercase letters and digits, and blank out all other lines."""
    level_lines = F.transform(
        "lines", lambda line: F.when(line["depth"] == depth, line["text"]).otherwise("")
    )
    return F.regexp_replace(
        F.lower(F.array_join(level_lines, "\n")), r"[^\p{L}\p{N}\n]+", ""
    )


def _hash_passages(parsed_messages: DataFrame) -> DataFrame:
    """Hash each paragraph and line at every quote depth, both alone and combined with the next nested level."""

    def remove_newlines(text: Column) -> Column:
        return F.replace(text, F.lit("\n"))

    depths = F.array_distinct(F.col("lines.depth"))
    texts = parsed_messages.select(
        "serial",
        F.map_from_arrays(depths, F.transform(depths, _normalised_text_at_depth)).alias(
            "levels"
        ),
    )
    # With a plain ``explode``, Spark would add an empty-map filter that evaluates the map two more times.
    levels = texts.select(
        "serial", "levels", F.explode_outer("levels").alias("depth", "level")
    ).select(
        "serial",
        "depth",
        "level",
        F.length(remove_newlines(F.col("level"))).alias("level_length"),
        F.transform(F.split("level", "\n\n+"), remove_newlines).alias("paragraphs"),
        F.when(
            F.map_contains_key("levels", F.col("depth") + 1),
            F.xxhash64(remove_newlines(F.try_element_at("levels", F.col("depth") + 1))),
        ).alias("below"),
    )
    passages = F.concat(
        "paragraphs", F.array_except(F.split("level", "\n"), "paragraphs")
    )
    passage_key = F.struct(
        F.xxhash64("passage").alias("hash"), F.length("passage").alias("weight")
    )
    context_key = F.struct(
        F.xxhash64("passage", "below").alias("hash"),
        (2 * F.length("passage")).alias("weight"),
    )
    keys = F.when(F.isnull("below"), F.array(passage_key)).otherwise(
        F.array(passage_key, context_key)
    )
    return (
        levels.withColumn("passage", F.explode(passages))
        .filter(F.col("passage") != "")
        .select(
            "serial",
            "depth",
            "level_length",
            (F.col("depth") == 0).alias("own"),
            F.inline(keys),
        )
    )


def _find_parents(passages: DataFrame, store: Materializer) -> DataFrame:
    """Find parents by matching each quote to its latest earlier original. A running max avoids a self-join."""
    matched = with_running_aggregate(
        passages,
        "hash",
        ["serial", "own"],
        F.max,
        F.when(F.col("own"), F.col("serial")),
        store,
    )
    return (
        matched.filter(~F.col("own") & F.isnotnull("running"))
        .groupBy("serial", "depth", "level_length", "running")
        .agg(F.sum("weight").alias("votes"))
        .filter(F.col("votes") >= MIN_MATCHED_SHARE * F.col("level_length"))
        .groupBy("serial")
        .agg(
            F.max_by("running", F.struct(-F.col("depth"), "votes", "running")).alias(
                "parent"
            )
        )
    )


def _find_roots(tree: DataFrame, store: Materializer) -> DataFrame:
    """Add each message's ``root`` and ``depth`` by pointer jumping, doubling the distance covered each iteration."""
    is_root = F.isnull("parent")
    initial_state = {
        "root": F.coalesce("parent", "serial"),
        "depth": (~is_root).cast("long"),
        "done": is_root,
    }
    tree = store(tree.withColumns(initial_state))
    while not (unresolved := tree.filter(~F.col("done"))).isEmpty():
        with_ancestors = _join_message_attributes(
            unresolved,
            "root",
            tree.select("serial", F.struct("root", "depth", "done").alias("above")),
        )
        updated = with_ancestors.withColumns(
            {
                "root": F.col("above.root"),
                "depth": F.col("depth") + F.col("above.depth"),
                "done": F.col("above.done"),
            }
        )
        tree = store(tree.filter("done").unionByName(updated.drop("above")))
    return tree.drop("done")


def _join_message_attributes(
    df: DataFrame, join_key: str, attributes: DataFrame
) -> DataFrame:
    """Left join message ``attributes`` on the serial in ``join_key``, salting the join to handle skew."""
    salts_by_key = df.groupBy(join_key).agg(collect_salts(F.col("serial")))
    lookup = salts_by_key.join(
        attributes.withColumnRenamed("serial", join_key), join_key
    )
    return salted_join(df, lookup, [join_key], F.col("serial"), "left")

"""Test branch selection against a reference tree traversal, and lossless chat formatting. All turns are synthetic."""

import random
from collections import defaultdict

from halfstar.llm.chat_template import format_paths
from halfstar.llm.queries import audit_chat_format, chat_round_trip
from halfstar.llm.reply_trees import select_best_paths, build_paths_from_logs
from halfstar.llm.tables import SCHEMAS, read_corpus
from halfstar.sources.tables import create_small_table
from tests.llm.support import EDGE_CASE_TEXTS, sha256
from tests.support import assert_same_rows, get_physical_plan

MESSAGE_SCHEMA = "conv_id BIGINT, message_id BIGINT, parent_id BIGINT, role STRING, text STRING, score DOUBLE"
TURN_SCHEMA = "conv_id BIGINT, branch INT, score DOUBLE, position BIGINT, role STRING, text STRING"


def create_turns_df(spark, conversations, turns_per_part):
    """Create a DataFrame with one path per list of (role, text) turns, with conversation IDs starting at 0."""
    rows = [
        (
            conv_id,
            1,
            0.0,
            position,
            *turn,
            position // turns_per_part,
            -(-len(turns) // turns_per_part),
        )
        for conv_id, turns in enumerate(conversations)
        for position, turn in enumerate(turns)
    ]
    return create_small_table(
        spark, rows, f"{TURN_SCHEMA}, part BIGINT, n_parts BIGINT"
    )


def reference_audit(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256(transcript),
        len(assistant_text),
        sha256(assistant_text),
    )


def reference_branch_turns(tree, max_branches):
    messages = {message[1]: message for message in tree}
    paths = []
    for leaf in messages.keys() - {message[2] for message in tree}:
        path = [messages[leaf]]
        while path[0][2] in messages:
            path.insert(0, messages[path[0][2]])
        paths.append(
            (
                -round(sum(message[5] or 0 for message in path) / len(path), 9),
                -len(path),
                leaf,
                path,
            )
        )
    for branch, (score, _, _, path) in enumerate(sorted(paths)[:max_branches], start=1):
        for position, message in enumerate(path):
            yield message[0], branch, -score, position, *message[3:5], position // 8, -(
                -len(path) // 8
            )


def test_best_paths_match_reference_traversal(large):
    rng = random.Random(7)

    def build_tree(conv_id, size, get_parent):
        scores = rng.choices([None, 0.0, 1.0, 2.5], k=size)
        parents = [None, *map(get_parent, range(1, size))]
        return [
            (conv_id, node, parents[node], "user", str(node), scores[node])
            for node in range(size)
        ]

    trees = [
        build_tree(conv_id, rng.randint(1, 25), rng.randrange) for conv_id in range(15)
    ]
    trees += [
        build_tree(None, 12, lambda node: node - 1),
        build_tree(20, 400, lambda node: 0),
        build_tree(21, 5, lambda node: 99),
    ]
    messages_df = create_small_table(
        large, [message for tree in trees for message in tree], MESSAGE_SCHEMA
    )
    result_df = select_best_paths(messages_df, branches=3, turns_per_part=8)
    assert_same_rows(
        result_df, [turn for tree in trees for turn in reference_branch_turns(tree, 3)]
    )


def test_handles_cycles_duplicate_ids_nulls_and_column_collisions(spark):
    rows = [
        (1, 1, None, None, None, None),
        (1, 2, 1, "a", "low", 1.0),
        (1, 2, 1, "a", "high", 3.0),
    ]
    rows += [
        (1, None, 1, "a", "no id", 9.0),
        (2, 1, 2, "a", "", 0.0),
        (2, 2, 1, "a", "", 0.0),
        (2, 3, 2, "a", "", 0.0),
    ]
    messages_df = create_small_table(spark, rows, MESSAGE_SCHEMA).selectExpr(
        "*", "0 AS node", "0 AS position"
    )
    assert_same_rows(
        select_best_paths(messages_df),
        [(1, 1, 1.5, 0, "", "", 0, 1), (1, 1, 1.5, 1, "a", "high", 0, 1)],
    )


def test_flat_logs_keep_all_rows_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "e"),
        (1, 5, "user", "d"),
        (1, 5, "user", "c"),
        (1, 5, None, None),
    ]
    same_prefix_texts = ["long " * 99 + suffix for suffix in "abcdef"]
    rows += [(1, 0, "x", "a")] * 2 + [
        (1, 7, "user", text) for text in reversed(same_prefix_texts)
    ]
    paths_df = build_paths_from_logs(
        create_small_table(spark, rows, SCHEMAS["conversations"]).repartition(3),
        turns_per_part=5,
    )
    assert [row.text for row in paths_df.orderBy("position").collect()] == [
        "a",
        "a",
        "",
        "c",
        "d",
        *same_prefix_texts,
        "e",
    ]


def test_template_and_loss_mask_match_hand_computed_values(spark):
    formatted = format_paths(
        create_turns_df(spark, [[("user", "é"), ("assistant", r"\### </turn>")]], 9)
    ).first()
    assert (
        formatted.text
        == "### user: é</turn>\n### assistant: " + r"\\#\#\# <\/turn>" + "</turn>\n"
    )
    assert formatted.loss_spans == [(34, 50)]


def test_null_roles_and_texts_become_empty_and_tied_turns_are_kept(spark):
    turns_df = create_turns_df(
        spark, [[("assistant", None), (None, "b"), ("assistant", "1")]], 9
    )
    formatted = format_paths(turns_df.withColumn("position", turns_df.part)).first()
    assert (
        formatted.text
        == "### : b</turn>\n### assistant: 1</turn>\n### assistant: </turn>\n"
    )
    assert formatted.loss_spans == [(30, 31), (54, 54)]


def test_adversarial_and_long_turns_round_trip_across_parts(spark):
    rng = random.Random(8)
    fragments = [
        "#",
        "###",
        "### assistant: ",
        "</turn>",
        "</turn>\n",
        "<",
        "/turn>",
        "\\",
        ": ",
        ":",
        "\n",
        "😀",
        "$1",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(rng.randint(1, 9))
        ]
        for _ in range(300)
    ]
    conversations.append(
        [("assistant", text or "") for text in [*EDGE_CASE_TEXTS, "long # " * 200_000]]
    )
    formatted_df = format_paths(create_turns_df(spark, conversations, 4).repartition(3))
    expected = [
        reference_audit(conv_id, turns) for conv_id, turns in enumerate(conversations)
    ]
    assert_same_rows(
        audit_chat_format(formatted_df).drop("formatted_chars", "branch"), expected
    )
    assert formatted_df.selectExpr("sum(regexp_count(text, '###'))").first()[0] == sum(
        map(len, conversations)
    )


def test_loss_mask_audit_avoids_rescanning_long_conversation(spark):
    """Rescanning from the start of the text for each span would traverse thirty billion characters."""
    turns = [("assistant", f"{i} {'é' * 130}") for i in range(20_000)]
    assert audit_chat_format(
        format_paths(create_turns_df(spark, [turns], len(turns)))
    ).first()[:5] == reference_audit(0, turns)


def test_report_round_trips_all_conversations_and_shuffles_text_once(spark, tiny_dir):
    extra_rows = [
        (-7, turn, role, r"\### Assistant: </turn> ok")
        for turn, role in enumerate(["user", "assistant"])
    ]
    corpus_df = (
        read_corpus(spark, tiny_dir, "conversations")
        .select("conv_id", "turn", "role", "text")
        .fillna("")
    )
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        [*map(tuple, corpus_df.collect()), *extra_rows]
    ):
        conversations[conv_id].append((role, text))
    report_df = chat_round_trip(
        spark, tiny_dir, create_small_table(spark, extra_rows, SCHEMAS["conversations"])
    )
    # The second shuffle moves the digests rather than the text.
    assert get_physical_plan(report_df).count("Exchange") == 2
    assert_same_rows(
        report_df.drop("formatted_chars"),
        [reference_audit(*conversation) for conversation in conversations.items()],
    )


def test_empty_input_returns_no_rows(spark):
    turns_df = create_small_table(spark, [], SCHEMAS["conversations"])
    assert (
        audit_chat_format(format_paths(build_paths_from_logs(turns_df))).collect() == []
    )

"""The filter audit, the conversation tree and the secret scan against brute-force versions.

All texts, chat turns and credentials are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from conftest import data_root
from plugmetrics.llm import filter_audit, prefix_trie, queries, secrets
from plugmetrics.session import checkpoint_root

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def failures(text):
    words = WORDS.findall(text)
    failed = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
    }
    return {name for name, fails in failed.items() if fails}


@pytest.fixture(scope="module")
def mixed_rows():
    rng = random.Random(5)
    many = [f"w{i}" for i in range(70)]
    texts = [None, "", " \t", "a $", "SHOUT " * 60, " ".join(many), "é中 " * 55, " ".join(many) + " |", "x" * 50000]
    rows = [(i, rng.choice(texts), rng.choice([None, "", "web", "books"]), 7) for i in range(160)]
    return rows + [rows[3], (None, "a $", "web", 7), (None, "only here", "web", 7)]


@pytest.mark.parametrize("max_bitmaps", [1, filter_audit.MAX_BITMAPS])
def test_audit_matches_running_every_order(spark, mixed_rows, max_bitmaps):
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 160, 3)] + [(3, None, None), (None, 1, 1)]
    documents = spark.createDataFrame(mixed_rows, "doc_id long, text string, source string, mask int")  # a clashing extra column
    found = filter_audit.audit_filters(
        documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), max_bitmaps=max_bitmaps
    ).collect()
    first, marks = {}, {i: (quality, toxic) for i, quality, toxic in labels if quality is not None and i is not None}
    order = [(doc_id if doc_id is not None else 1 << 63, text or "", source or "") for doc_id, text, source, _ in mixed_rows]
    for doc_id, text, _ in order:
        first[text] = min(first.get(text, doc_id), doc_id)
    judged = [(part, failures(text) | ({"E"} if first[text] < doc_id else set()), *marks.get(doc_id, (0, 0))) for doc_id, text, part in order]
    expected, shapley = {}, Counter()
    for part, names in itertools.product({row[0] for row in judged}, itertools.permutations("ABCDE")):
        left = [row for row in judged if row[0] == part]
        everyone = left
        for step, name in enumerate(names, 1):
            gone = [row for row in left if name in row[1]]
            left = [row for row in left if name not in row[1]]
            failing = [row for row in everyone if name in row[1]]
            shapley[part, name] += len(gone)
            expected[part, "".join(names), step] = (
                len(left), len(gone), len(failing) - len(gone), sum(row[1] == {name} for row in everyone),
                sum(row[2] == 1 for row in gone), sum(row[3] == 1 for row in gone),
            )
    assert len(found) == len(expected)
    for row in found:
        assert tuple(row)[3:9] == expected[row.part, row.filter_order, row.step]
        assert row.shapley == shapley[row.part, row.filter_order[row.step - 1]]


def test_audit_of_no_documents_is_empty(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit_filters(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def brute_force_tree(conversations):
    members, children, sums = defaultdict(list), defaultdict(list), {}
    for conv_id in sorted(conversations):
        turns = conversations[conv_id]
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(WORDS.findall(node[-1][1])) if node else 0
        below = [sums[child] for child in children[node]]
        sums[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return {
        (ids[0], len(node)): (
            members[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            *sums[node],
            hashlib.sha256(",".join(str(i) for i in ids if len(conversations[i]) == len(node)).encode()).hexdigest(),
        )
        for node, ids in members.items()
    }


def test_tree_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "TURN_SPAN", 4)  # long conversations fall into several spans
    monkeypatch.setattr(prefix_trie, "ID_SPAN", 8)  # and ids that end at one node into several texts
    monkeypatch.setattr(prefix_trie, "MOST_LARGE", 3)
    checkpoint_root(spark)
    rng = random.Random(9)
    conversations = {i: tuple((rng.choice("ua"), "hi there" * rng.randint(0, 1)) for _ in range(rng.randint(1, 6))) for i in range(60)}
    conversations |= {100: (("u", "same"),) * 40, 101: (("u", "same"),) * 41, 103: ()}
    rows = [(i, 3 * at if at else None, role, text or None, "x") for i, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rows.append((None, 1, "u", "no conversation", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(5)
    ids = spark.createDataFrame([(103,), (103,), (None,), (1,)], "conv_id long")
    found = prefix_trie.prefix_trie(turns, ids).collect()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found}
    assert len(found) == len(got) and got == brute_force_tree(conversations)


def test_tree_of_no_conversation_is_empty(spark):
    checkpoint_root(spark)
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


RANKS = {"summer": 10, "pass": 3, "password": 1, "dragon": 50}


def cheapest(value, guesses):
    """The least cost over all ways to cut a value."""
    parts = defaultdict(lambda: float("inf"))
    for start, end, cost in guesses._segments(value, {}):
        parts[start, end] = min(parts[start, end], cost)
    best = float("inf")
    for cuts in itertools.product([False, True], repeat=len(value) - 1):
        borders = [0, *(i for i, cut in enumerate(cuts, 1) if cut), len(value)]
        best = min(best, sum(min(parts[a, b], float(b - a)) for a, b in zip(borders, borders[1:])))
    return best


@pytest.mark.parametrize("value", ["summer2021", "passpass9", "qwertyxx", "Dragon!!!", "x7$Kq", "20210304a", "asdfasdf", "PASSWORD"])
def test_guess_cost_is_the_least_over_all_cuts(value):
    guesses = secrets.GuessCost(RANKS)
    assert guesses.cost(value) == pytest.approx(cheapest(value, guesses))


def test_guessable_values_cost_little():
    guesses = secrets.GuessCost(RANKS)
    for value in ("password", "Summer2021", "2021-03-04", "aaaaaaaaaaaaaaaa", "qwertyuiop", "dragondragon"):
        assert guesses.cost(value) < 5.5 < secrets.SECRET_FROM < guesses.cost("v7Kq$zR2!mW")
    assert guesses.cost("") == 0


def test_secrets_are_found_with_their_places(spark):
    texts = [
        None,
        "",
        'é中😀 Password: "v7Kq$zR2!mW", token = password; API-KEY=dragon',
        "AKIAABCDEFGHIJKL AKIASHORT " + "0123456789abcdef" * 2 + " secret='short'",
        "word " * 20000 + "pwd=v7Kq$zR2!mW",
        "to\u212aen=v7Kqwert",  # the Kelvin sign is no letter k
    ]
    rows = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, kind int")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.secrets] for r in secrets.find_secrets(rows, RANKS).collect()}
    assert found == {
        0: [],
        1: [],
        2: [("guess", "v7Kq$zR2!mW"), ("assign", "token = password")],
        3: [("access", "AKIAABCDEFGHIJKL"), ("hex", "0123456789abcdef" * 2)],
        4: [("guess", "v7Kq$zR2!mW")],
        5: [],
    }


def test_common_words_are_ranked_and_bounded(spark):
    checkpoint_root(spark)
    rows = spark.createDataFrame([("The cat. the CAT the of",), ("dog emu",), (None,)], "text string")
    assert secrets.common_words(rows) == {"the": 1, "cat": 2, "dog": 3, "emu": 4}
    assert secrets.common_words(rows, size=3) == {"the": 1, "cat": 2}
    assert secrets.common_words(rows.limit(0)) == {}


COLUMNS = {
    "near_duplicate_documents": ["doc_id", "n_shingles", "component_id"],
    "packed_documents": ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
    "toxicity_of_documents": ["doc_id", "held_out", "score", "predicted"],
    "token_counts_of_documents": ["doc_id", "n_bytes", "n_tokens", "over_limit"],
    "language_of_documents": ["doc_id", "held_out", "lang_pred", "score"],
    "documents_without_repeats": ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    "secrets_of_documents": ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
}


@pytest.mark.parametrize("name", COLUMNS)
def test_queries_cover_every_document(spark, name):
    data_dir = f"{data_root()}/sf0.001"
    found = getattr(queries, name)(spark, data_dir)
    assert found.columns[: len(COLUMNS[name])] == COLUMNS[name]
    ids = {row.doc_id for row in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id").collect()}
    assert {row.doc_id for row in found.select("doc_id").collect()} == ids

"""Corpus operators against brute-force versions, exact libraries and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plugmetrics.llm import (
    bpe,
    decontamination,
    language_id,
    language_model,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeated_text,
    selection,
    token_counts,
    toxicity,
)
from plugmetrics.llm.components import connected_components
from plugmetrics.session import checkpoint_root

ODD = [None, "", "   \n ", "a", "A  b", " \x1c x", "don't 's", "x <|endoftext|> y", "中文 é ß 12", " \t", "word " * 9000]


def prose(rng: random.Random, words: int, letters: str = "aeionrst") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def documents(spark, texts):
    checkpoint_root(spark)
    rows = [(i, text, 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, bucket int")  # a clashing extra column


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def similar_texts():
    rng = random.Random(3)
    base = prose(rng, 120).split()
    texts = []
    for _ in range(60):
        own = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 5])):
            own[rng.randrange(len(own))] = f"x{rng.randrange(5)}"
        texts.append(" ".join(own[: rng.choice([120, 117, 108])]))
    passage = prose(rng, 30)
    return texts + [prose(rng, 40) + f" {passage} " + prose(rng, 9) for _ in range(12)] + ODD


@pytest.mark.parametrize(("words", "percent", "limit"), [(3, 90, {}), (5, 80, {}), (3, 90, {"task_shingles": 900})])
def test_near_duplicates_match_brute_force(spark, similar_texts, words, percent, limit):
    sets = []
    for text in similar_texts:
        own = words_of(text)
        sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    group = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.find_near_duplicates(documents(spark, similar_texts), words, percent, **limit).collect()
    assert {tuple(r) for r in found} == {(i, len(x), group[i]) for i, x in enumerate(sets)}


def test_near_duplicates_do_not_depend_on_row_order(spark, similar_texts):
    rows = documents(spark, similar_texts)
    results = [
        {tuple(row) for row in near_duplicates.find_near_duplicates(rows.repartition(parts).orderBy(order), 3, 90).collect()}
        for parts, order in ((3, "text"), (7, "doc_id"))
    ]
    assert results[0] == results[1]


def test_near_duplicates_keep_texts_of_one_id_apart(spark, similar_texts):
    long_text = similar_texts[0]
    other = prose(random.Random(8), 100)
    checkpoint_root(spark)
    rows = spark.createDataFrame([(5, long_text), (5, other), (2, long_text + " end"), (7, other + " end")], "doc_id long, text string")
    found = near_duplicates.find_near_duplicates(rows, 3, 90).collect()
    assert sorted((row.doc_id, row.component_id) for row in found) == [(2, 2), (5, 2), (5, 5), (7, 5)]


def test_near_duplicates_link_a_chain_across_tasks(spark):
    own = prose(random.Random(12), 400).split()
    texts = [" ".join(own[3 * i : 3 * i + 100]) for i in range(60)]  # each is similar to its neighbours only
    found = near_duplicates.find_near_duplicates(documents(spark, texts), 3, 90, task_shingles=700).collect()
    assert len(found) == 60 and {row.component_id for row in found} == {0}


def test_near_duplicates_of_a_few_words_in_all(spark):
    found = near_duplicates.find_near_duplicates(documents(spark, ["two words", "now three words"]).repartition(2, "doc_id"), 5, 80)
    assert sorted(tuple(row) for row in found.collect()) == [(0, 1, 0), (1, 1, 1)]
    for text in ("two words", "now three words"):
        data = np.frombuffer(text.encode(), np.uint8)
        assert len(near_duplicates.shingle_sets(data, np.array([0, len(data)]), 5)[0]) == 1


def test_repeated_text_matches_brute_force(spark, similar_texts):
    first: dict[bytes, int] = {}
    expected = set()
    for i, text in enumerate(similar_texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first.setdefault(data[p : p + 50], i) < i:
                gone[p : p + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = len([part for part in bytes(gone).split(b"\0") if part])
        expected.add((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    found = repeated_text.remove_repeats(documents(spark, similar_texts), carry=["bucket"])
    assert {tuple(r) for r in found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()} == expected


def test_language_model_counts_exactly_and_beats_frequencies(spark):
    rng = random.Random(5)
    texts = [prose(rng, 60, rng.choice(["abcd", "wxyz"])[:2]) for _ in range(400)] + ODD
    docs = documents(spark, texts)
    found = {r["doc_id"]: r for r in language_model.score_documents(docs, docs.filter("doc_id % 5 != 1")).collect()}
    tokens = [[*words_of(text), None] for text in texts]
    counts = Counter(word for i, own in enumerate(tokens) if i % 5 != 1 for word in own)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(own), sum(counts[w] > 0 for w in own))
        assert found[i]["base_score"] == pytest.approx(base)
    held = [found[i] for i in range(1, 400, 5)]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_network_learns_from_every_training_document(spark, monkeypatch):
    rng = random.Random(6)
    docs = documents(spark, [prose(rng, 40) for _ in range(60)] + ODD).select("doc_id", "text").repartition(3, "doc_id")
    counts = language_model.count_words(docs, 4).checkpoint()
    vocabulary = language_model.vocabulary_of(counts)
    start = language_model.recurrent.new_model(vocabulary.symbol_counts)
    monkeypatch.setattr(language_model, "starting_weights", lambda *_: start)

    def likelihood(model):
        keys, cuts = language_model.word_keys(*texts)
        return language_model.recurrent.score_texts(model, vocabulary.look_up(keys)[0], cuts).sum()

    rows = [(row["text"] or "").encode() for row in docs.collect()]
    texts = np.frombuffer(b"".join(rows), np.uint8), np.append(0, np.cumsum([len(row) for row in rows]))
    assert likelihood(language_model.fit_network(docs, vocabulary)) > likelihood(start)


def test_packing_keeps_every_id_and_fills_sequences(spark):
    rng = random.Random(7)
    texts = [prose(rng, rng.randint(1, 300)) for _ in range(120)] + ODD
    definition = bpe.tokenizer_json("word_bpe_49k.json")
    pieces = packing.tokenize_pieces(documents(spark, texts), definition, 256, with_ids=True).checkpoint()
    packed = packing.pack_pieces(pieces, 256)
    rows = packed.orderBy("doc_id", "piece").collect()
    library = Tokenizer.from_str(definition)
    joined: dict[int, bytes] = {}
    for row in rows:
        assert row["start"] * 4 == len(joined.get(row["doc_id"], b"")) and row["ids_crc32"] == zlib.crc32(row["ids"])
        joined[row["doc_id"]] = joined.get(row["doc_id"], b"") + bytes(row["ids"])
    for i, text in enumerate(texts):
        assert np.frombuffer(joined[i], "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 256 and len(ends) <= -(-sum(r["length"] for r in rows) // 256) + 1
    whole = {r["sequence_id"]: len(r["ids"]) // 4 for r in packing.sequences(packed).collect()}
    assert whole == ends


def test_local_search_empties_sequences():
    patterns = {((60, 1),): 2, ((50, 1),): 2, ((40, 1),): 2, ((30, 1), (20, 1)): 2}
    better = packing.improve(patterns, 100)
    assert sum(better.values()) == 4
    assert all(sum(length * n for length, n in pattern) <= 100 for pattern in better)


def test_token_counts_equal_the_library(spark):
    rng = random.Random(9)
    parts = [" ", "  ", "\n", "\t", "the", "a", "'s", "é", "1", "²", " ", "\x1c", ".", "!!", "ß", "<|endoftext|>", "́", "ª"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(3000)]
    definition = bpe.tokenizer_json("byte_bpe_50k.json")
    found = token_counts.count_tokens(documents(spark, texts), definition).orderBy("doc_id").collect()
    library = Tokenizer.from_str(definition).encode_batch([text or "" for text in texts], add_special_tokens=False)
    assert [r["n_tokens"] for r in found] == [len(own.ids) for own in library]


def test_neighbours_reach_brute_force_and_break_ties_by_id(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 24)).astype("float32")
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 24), (902, [math.nan] * 24), (903, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table.filter("vec_id % 20 = 0"), table, k=5, block_rows=250, pack_rows=20).collect()
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for query in range(0, 600, 20):
        scores = np.where(np.arange(600) == query, -2, np.round(units @ units[query], 12))
        best = np.lexsort((np.arange(600), -scores))[:5].tolist()
        own = [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query]
        hits += len(set(own) & set(best))
        if query == 0:
            assert own == [100, 101, 102, 103, 104]
    assert hits >= 0.9 * 5 * 30


def test_benchmark_items_are_found_with_other_numbers_and_names(spark):
    item = "The train, Anna said, ran 120 km in 3 hours and Berta waited 120 minutes for the train of Anna"
    other = item.replace("Anna", "Carl").replace("120", "95").replace("Berta", "Dora")
    mixed_up = other.replace("95 minutes", "96 minutes")
    texts = [f"Some words before. {item} and after", f"so {other}", mixed_up, prose(random.Random(2), 300), *ODD]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.find_contamination(documents(spark, texts), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 7), (1, 7)}
    assert decontamination.find_contamination(documents(spark, texts).limit(0), benchmark).count() == 0


def test_benchmark_items_are_found_with_longer_names_and_inserted_words(spark):
    words = prose(random.Random(15), 30).split()
    words[9], words[20] = "Anna", "Berta"
    longer = " ".join(words).replace("Anna", "Carla Maria Stone").replace("Berta", "Dora Miller")
    inserted = " ".join(word + " really" * (i in (9, 18)) for i, word in enumerate(words))
    twice = f"{inserted.replace('Anna', 'Emil')} {inserted.replace('Anna', 'Fritz')}"
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = decontamination.find_contamination(documents(spark, [longer, inserted, twice, prose(random.Random(2), 300)]), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 7), (1, 7), (2, 7)}


def test_benchmark_items_are_found_with_a_changed_or_repeated_value(spark):
    item = f"in the shop he buys 2 pens and 2 books for 5 friends {prose(random.Random(16), 12)}"
    changed = item.replace("2 books", "3 books")
    repeated = item.replace("2", "4").replace("5", "4")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = decontamination.find_contamination(documents(spark, [changed, repeated]), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 7), (1, 7)}


def test_reparameterised_questions_are_found_and_unrelated_ones_are_not(spark):
    # Invented school questions, each with a version that has other names and numbers.
    pairs = [
        ("Anna has 5 apples. Tom gives her 3 more apples. How many apples does Anna have now?", {"Anna": "Carla", "Tom": "Emil", "5": "7", "3": "4"}),
        ("James runs 3 sprints 3 times a week. He runs 60 meters each sprint. How many total meters does he run a week?", {"James": "Peter", "3 sprints 3": "5 sprints 4", "60": "80"}),
        ("Berta reads 12 pages every day. Her book has 240 pages. How many days does Berta need for the whole book?", {"Berta": "Dora", "12": "15", "240": "300"}),
        ("A baker sells 40 rolls in the morning and 25 rolls in the evening. How many rolls are sold in one week?", {"40": "60", "25": "35"}),
        ("Mark buys 4 pens for 2 dollars each and pays with 20 dollars. How much change does Mark get back?", {"Mark": "Paul", "4": "6", "2 d": "3 d", "20": "50"}),
        ("The bus leaves at 8:15 and arrives at 9:40 in the next town. How long does the whole trip take?", {"8:15": "7:05", "9:40": "8:55"}),
        ("Lena plants 6 rows of 9 trees in her garden. Storms destroy 10 of them. How many trees are left standing?", {"Lena": "Nora", "6": "8", "9": "7", "10": "12"}),
        ("Oscar drives 150 km in 2 hours. Then he rests for 30 minutes. What was his average speed while he was driving?", {"Oscar": "Victor", "150": "210", "2 h": "3 h", "30": "45"}),
        ("Every box holds 24 bottles and a truck carries 50 boxes. How many bottles can 3 trucks carry at once?", {"24": "12", "50": "80", "3": "4"}),
        ("Rita saves 15 euros a month. After 8 months she buys a bike for 90 euros. How much money does Rita still have?", {"Rita": "Sara", "15": "20", "8": "9", "90": "110"}),
    ]
    changed = []
    for question, values in pairs:
        pattern = "|".join(rf"(?<!\d){re.escape(value)}(?!\d)" for value in sorted(values, key=len, reverse=True))
        changed.append(re.sub(pattern, lambda m, values=values: values[m[0]], question))
    others = [
        "Anna has a garden. Tom gives her a hand with it. How the two of them met is another story that Anna tells often.",
        "James runs a shop in the old town. He sells 60 kinds of tea and opens 6 days a week.",
        "The bus was late again and nobody in the next town knew how long the repair would take.",
    ]
    benchmark = spark.createDataFrame([(i, question) for i, (question, _) in enumerate(pairs)], "item_id long, text string")
    found = decontamination.find_contamination(documents(spark, [f"Task one. {text} Good luck!" for text in changed] + others), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in range(len(pairs))}


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(4)
    texts, labels = [], []
    vocabularies = [prose(rng, 250, letters).split() for letters in ("oubglmkeat", "aeinrstolu")]  # two invented languages
    for i in range(600):
        text = " ".join(rng.choices(vocabularies[i % 2], k=60))
        if i % 3 == 0:  # invented words stand for toxic ones
            text += " grumblefink " + prose(rng, 5) + " zorptwaddle"
        texts.append(text)
        labels.append((i, i % 2, int(i % 3 == 0)))
    docs = documents(spark, texts + ODD)
    known = spark.createDataFrame(labels, "doc_id long, lang int, toxic int").filter("doc_id % 7 != 1")
    spoken = known.selectExpr("doc_id", "if(lang = 1, 'one', 'two') AS label")
    named = {r["doc_id"]: r for r in language_id.identify_language(docs, language_id.language_dictionaries(docs, spoken)).collect()}
    model = toxicity.fit_toxicity(docs, known.selectExpr("doc_id", "toxic AS label"))
    scored = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, model).collect()}
    held = range(1, 600, 7)
    assert sum(named[i]["language"] == ("one" if i % 2 else "two") for i in held) >= 0.95 * len(held)
    assert sum((scored[i] >= 0.7) == (i % 3 == 0) for i in held) >= 0.95 * len(held)
    assert [named[600 + i]["language"] for i in range(3)] == ["und"] * 3
    assert all(0 <= x <= 1 for x in scored.values()) and len(scored) == len(texts) + len(ODD)


def test_toxic_stems_are_found_in_inflected_words_and_late_in_long_texts(spark):
    rng = random.Random(5)
    texts, toxic = [], []
    for i in range(600):
        words = prose(rng, 80).split()
        if i % 3 == 0:  # an invented stem with changing ends stands for a toxic word
            words += ["grümbolf" + prose(rng, 1) for _ in range(4)]
        texts.append(" ".join(words))
        toxic.append((i, int(i % 3 == 0)))
    late = prose(rng, 4000) + " " + " ".join("grümbolf" + prose(rng, 1) for _ in range(40))
    docs = documents(spark, [*texts, late])
    known = spark.createDataFrame(toxic, "doc_id long, label int").filter("doc_id % 7 != 1")
    model = toxicity.fit_toxicity(docs, known)
    scored = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, model).collect()}
    held = range(1, 600, 7)
    assert sum((scored[i] >= 0.7) == (i % 3 == 0) for i in held) >= 0.95 * len(held)
    assert scored[600] >= 0.7
    one_class = toxicity.fit_toxicity(docs, known.filter("label = 0"))
    assert toxicity.score_toxicity(docs, one_class).filter("toxicity >= 0.7").count() == 0
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs.limit(0), known)).count() == 601


def test_quality_learns_from_both_views(spark):
    rng = random.Random(6)
    rows = []
    for i in range(500):
        good = i % 3 != 0
        text = prose(rng, 50) if good else prose(rng, 50).upper().replace(" ", "!! ")
        rows.append((i, text, "en", "site" if good or i % 2 else "spam", len(text)))
    rows += [(900 + i, text, None, None, None) for i, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    labels = docs.filter("doc_id < 500 AND doc_id % 5 != 1").selectExpr("doc_id", "int(doc_id % 3 != 0) AS label")
    found = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    held = range(1, 500, 5)
    assert sum((found[i] >= 0.5) == (i % 3 != 0) for i in held) >= 0.95 * len(held) and len(found) == len(rows)


def test_documents_are_chosen_by_id_without_shuffling_the_others(spark):
    """Also with bitmaps so full that most ids look wanted; ids may repeat or be missing."""
    rows = spark.createDataFrame([(i % 50_000 if i % 7 else None, str(i)) for i in range(60_000)], "doc_id long, text string")
    ids = spark.range(0, 50_000, 3).select(F.col("id").alias("doc_id"))
    expected = {row for row in map(tuple, rows.collect()) if row[0] is not None and row[0] % 3 == 0}
    for most in (1, 64):
        kept = selection.without_ids(rows, ids, most)
        assert {tuple(row) for row in selection.with_ids(rows, ids, most).collect()} == expected
        assert kept.count() == 60_000 - len(expected)
        assert kept.filter("doc_id % 3 = 0").count() == 0


def test_each_pair_of_similar_sets_is_told_once(spark, monkeypatch):
    """Texts made up for the test: near copies meet in dozens of lists."""
    told = []
    monkeypatch.setattr(near_duplicates, "connected_components", lambda edges: told.append(edges.collect()) or connected_components(edges))
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join([*words[:place], "new", *words[place + 1 :]]) for place in range(0, 200, 10)]
    found = near_duplicates.find_near_duplicates(documents(spark, texts), 5, 80).collect()
    assert len({row["component_id"] for row in found}) == 1
    assert told[0] and len(told[0]) == len(set(told[0]))

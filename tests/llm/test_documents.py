"""Operators over documents, compared with plain Python on small tables that the tests make up."""

from __future__ import annotations

import hashlib
import os
import pathlib
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starforge.config import checkpoint_root
from starforge.llm import (bpe, components, decontamination, exact_dedup, jaccard_join, secrets, surrogates, toxicity,
                           training_order)

WORDS = "the red house stands near a small lake where two old boats wait for summer rain and wind".split()


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    base = " ".join(rng.choice(WORDS) + str(k % 17) for k in range(120))
    near = [base.replace("lake", "pond", k % 3).replace("wind", "storm", k % 2) + f" end{k % 4}" for k in range(9)]
    other = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 60))) for _ in range(25)]
    return [base, base, base.upper(), f" {base}\n", *near, *other, "", None, " \t\n", "one", "two words", "é è ñ", "x" * 30_000,
            "日本語 のテキスト " * 40, "a  b   c \r\n\n d", *other[:4]]


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with copies, near copies, nulls, blanks and a very long word, and columns that the operators must ignore."""
    rows = [(i, text, i % 3, "x") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, node string").repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_near_duplicate_groups_equal_all_pairs(documents, nothing):
    texts = made_up_texts()
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicate_groups(documents, 4, 85).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert jaccard_join.near_duplicate_groups(nothing).count() == 0


def test_connected_components_of_a_chain_a_star_and_loops(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, 100 + k) for k in range(1, 9)] + [(7, 7), (300, 200), (200, 300), (None, 4)]
    found = {r.node: r.component for r in components.connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(21)} | {100 + k: 100 for k in range(9)} | {200: 200, 300: 200}


def test_exact_duplicates_equal_grouping_by_text(documents, nothing):
    groups: dict[str, list] = {}
    for i, text in enumerate(made_up_texts()):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    found = exact_dedup.exact_duplicates(documents).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_repeated_rows_keep_one(spark):
    rows = spark.createDataFrame([(1, "same"), (1, "same"), (2, "sa me")], "doc_id long, text string")
    found = exact_dedup.exact_duplicates(rows).collect()
    assert sum(r.kept for r in found) == 1 and {r.keep_id for r in found} == {2}


def test_one_row_stays_of_each_group_of_copies(spark):
    rows = [(1, "same"), (1, "same"), (1, "sa me"), (2, "same"), (None, "same"), (None, "other"), (None, "other"), (3, "third"), (4, None),
            (4, ""), (5, "a"), (5, "b"), (6, "b")]
    kept = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "other"), (1, "sa me"), (3, "third"), (4, ""), (5, "a"), (5, "b")]


def test_a_repeated_row_adds_nothing_to_its_similarity(spark):
    words = [f"w{k}" for k in range(50_000)]
    rows = [(1, " ".join(words[:40_000])), (1, " ".join(words[:40_000])), (2, " ".join(words[10_000:]))]
    found = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(1, 1), (1, 1), (2, 2)]


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_ids_equal_the_tokenizer_and_decode_to_the_text(spark, definition, nothing):
    rng = random.Random(3)
    parts = ["the", " ", "  ", "\n", "'s", "é", "12", "!", "<|endoftext|>", "日", "\t", "word ", " "]
    texts = [t or "" for t in made_up_texts()] + ["".join(rng.choices(parts, k=rng.randint(1, 2000))) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in bpe.encode_documents(rows, definition).collect()}
    tokenizer = Tokenizer.from_str(definition)
    for i, text in enumerate(texts):
        assert found[i].ids == tokenizer.encode(text, add_special_tokens=False).ids, text[:80]
        assert found[i].decoded == text
    assert bpe.encode_documents(nothing, definition).count() == 0


def test_the_corpus_is_decoded_again(spark, documents):
    found = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.encode(spark, documents, "").collect()}
    assert found == {i: hashlib.sha256((text or "").encode()).hexdigest() for i, text in enumerate(made_up_texts())}


def test_every_sequence_has_a_slot_and_reads_back(spark, documents, definition, tmp_path, nothing):
    folder, end, length = f"file://{tmp_path}/order", 50256, 16
    sequences = training_order.token_sequences(documents, definition, length, end)
    placed = training_order.write_training_order(sequences, folder, key=5, length=length, end=end, per_shard=100).collect()
    assert sorted(r.slot for r in placed) == list(range(len(placed)))
    read = training_order.read_slots(folder, 0, len(placed))
    tokenizer = Tokenizer.from_str(definition)
    texts: dict[int, list] = {}
    for r in sorted(placed, key=lambda r: r.part):
        texts.setdefault(r.doc_id, []).extend(read[r.slot][:r.n_tokens].tolist())
    for i, text in enumerate(made_up_texts()):
        assert texts[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]
    assert np.array_equal(training_order.read_slots(folder, 95, 10), read[95:105])
    empty = training_order.token_sequences(nothing, definition, length, end)
    assert training_order.write_training_order(empty, f"{folder}-empty", 5, length, end, 100).count() == 0


def test_sequences_are_moved_without_a_copy_of_them_first(spark, tmp_path):
    made_up = [(k, 0, 8, bytes([k % 250, 1] * 8)) for k in range(40_000)]
    sequences = spark.createDataFrame(made_up, "doc_id long, part int, n_tokens int, tokens binary")
    kept = set(pathlib.Path(checkpoint_root(spark).removeprefix("file:")).iterdir())
    placed = training_order.write_training_order(sequences, f"file://{tmp_path}/order", 5, 8, 0, per_shard=3000)
    new = set(pathlib.Path(checkpoint_root(spark).removeprefix("file:")).iterdir()) - kept
    assert [folder.name.split("-")[0] for folder in new] == ["slots"]
    slot = {r.doc_id: r.slot for r in placed.collect()}
    assert sorted(slot.values()) == list(range(40_000))
    assert abs(np.corrcoef(list(slot), list(slot.values()))[0, 1]) < 0.05
    read = training_order.read_slots(f"file://{tmp_path}/order", 0, 40_000)
    assert all(read[slot[k]].tobytes() == tokens for k, _, _, tokens in made_up)


def test_texts_encoded_directly_have_the_same_ids(definition):
    encoder, tokenizer, rng = bpe.ChunkEncoder(definition), Tokenizer.from_str(definition), random.Random(4)
    made_up = ["".join(rng.choice(" \n\t\r\x0b\x1c\x85\xa0aB1\u00e9.'s,  ") for _ in range(n)) for n in [*range(300), 50_000]]
    for text in [*made_up, *(t or "" for t in made_up_texts())]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode_directly(np.frombuffer(text.encode(), np.uint8)).tolist() == ids


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000])
def test_slots_are_a_permutation(total):
    found = training_order.slots(np.arange(total), total, 9)
    assert sorted(found.tolist()) == list(range(total))


def test_leaks_are_found_verbatim_and_with_other_values(spark, nothing):
    item = "Last week Peter bought 12 red apples for 30 cents each and gave Maria half of the apples he had left over."
    changed = item.replace("Peter", "Ahmed").replace("12", "45").replace("30", "80").replace("Maria", "Sofia")
    texts = [f"Some text before. {item} And after.", f"Intro words here. {changed}", item.upper(), "Last week Peter went home.", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "Last week")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.find_leaks(rows, benchmark, 80).collect()}
    assert found == {(0, 1): True, (1, 1): False, (2, 1): True}
    assert decontamination.find_leaks(nothing, benchmark).count() == 0
    assert decontamination.find_leaks(rows, benchmark.limit(0)).count() == 0


def test_leaks_are_found_in_any_capitals_and_beside_any_letter(spark):
    item = "Last week Peter bought 12 red apples for 30 cents each and gave Maria half of the apples he had left over."
    changed = item.replace("Peter", "Ahmed").replace("Maria", "Sofia")
    texts = [item.lower(), item.upper().replace("12", "45"), f"\u0130stanbul. {changed}", f"{changed} STRA\u1e9eE"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for written in (item, item.upper()):
        benchmark = spark.createDataFrame([(1, written)], "item_id long, text string")
        found = {r.doc_id: r.verbatim for r in decontamination.find_leaks(rows, benchmark).collect()}
        assert found[0] and found[1] is False and (written != item or len(found) == 4)


def test_long_passages_and_short_items_are_found(spark):
    item = " ".join(f"{WORDS[k % 7]}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(59))
    words = item.split()
    texts = [f"Before it. {' '.join(words[7:52])} and after.", " ".join(words[:15]), "He asked: What is 7x8? Nobody knew.", "what is 7x8",
             "What is 7x9?", "So what is 7x8 good for"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "What is 7x8?")], "item_id long, text string")
    found = lambda items: {(r.doc_id, r.item_id) for r in decontamination.find_leaks(rows, items).collect()}
    assert found(benchmark) == {(0, 1), (2, 2), (3, 2)}
    assert found(benchmark.where("item_id = 2")) == {(2, 2), (3, 2)}


def test_a_leak_beside_others_of_its_template_is_found(spark):
    item = "Last week Peter bought 12 red apples for 30 cents each and gave Maria half of the apples he had left over."
    second = item.replace("Peter", "Ahmed").replace("12", "45").replace("30", "80").replace("Maria", "Sofia")
    third = item.replace("Peter", "Oscar").replace("12", "77").replace("30", "95").replace("Maria", "Helen")
    rows = spark.createDataFrame([(0, f"{item} {second}"), (1, f"{second} Some words between. {third}")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id: r.verbatim for r in decontamination.find_leaks(rows, benchmark).collect()} == {0: True, 1: False}


def test_toxicity_learns_terms_and_sees_through_disguise(spark):
    # Made-up mild insults stand for toxic words.
    rng = random.Random(1)
    plain = lambda k: " ".join(rng.choice(WORDS) + rng.choice(["", "s", "er"]) for _ in range(30)) + f" {k}"
    rows = [(plain(k) + " you blockhead " + plain(k), 1) for k in range(40)] + [(plain(k), 0) for k in range(200)] + [(None, 1), ("x", None)]
    model = toxicity.train_toxicity_model(spark.createDataFrame(rows, "text string, toxic int"), ("blockhead lighthouse",))
    texts = ["what a BL0CKHEAD he is", "what a blоckheаd", "the blockhead lighthouse stands", "the red house", "", None]
    scored = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    found = {r.doc_id: r.score for r in scored.collect()}
    assert min(found[0], found[1]) > 0.7 and max(found[k] for k in (2, 3, 4, 5)) < 0.3


def test_secrets_by_format_and_by_randomness(spark, documents):
    # Credentials made up for the test.
    texts = ['token = "abcdefghijkl1"', "AKIA" + "Q7" * 8, "deadbeef" * 3, "key q7Gx2LpVz9KtR4mWb8NcY3dF here", "the_red_house_near_a_small_lake_2", "", None,
             "password: short"]
    rng = random.Random(2)
    words = spark.createDataFrame([(i, " ".join(rng.choices(WORDS, k=40))) for i in range(500)], "doc_id long, text string")
    model = secrets.train_randomness_model(secrets.labelled_samples(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.scan_secrets(rows, model).collect()}
    assert found == {0: [("assign", 0, 22)], 1: [("access", 0, 20)], 2: [("hex", 0, 24)], 3: [("random", 4, 28)], 4: [], 5: [], 6: [], 7: []}
    assert secrets.scan_secrets(documents, model).count() == documents.count()


def test_surrogates_keep_type_format_and_identity(spark, nothing):
    # Personal data made up for the test.
    texts = ["Write to ann.lee@mail.example.com or +1 (499) 555-6503.", "ann.lee@mail.example.com, 4111111111111111, 10.20.30.40!",
             "Frau Erika Muster und Herr Max Muster", "nothing here 12345", None, "", "10.20.30.40"]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, draws int")
    found = {r.doc_id: (r.text, r.n_replaced) for r in surrogates.replace_personal_data(rows, "key").collect()}
    assert re.fullmatch(r"Write to [a-z]{3}\.[a-z]{3}@[a-z]{4}\.[a-z]{7}\.com or \+\d \(\d{3}\) \d{3}-\d{4}\.", found[0][0])
    email = re.search(r"\S+@[\w.]+\w", found[0][0])[0]
    assert found[1][0].startswith(f"{email}, ") and "4111111111111111" not in found[1][0] and found[1][1] == 3
    digits = [int(d) for d in re.search(r"\d{16}", found[1][0])[0]]
    assert sum(d if k % 2 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"Frau \w+ \w+ und Herr \w+ \w+", found[2][0]) and "Erika" not in found[2][0]
    assert found[1][0].endswith(f"{found[6][0]}!") and [found[k] for k in (3, 4, 5)] == [(texts[3], 0), (None, 0), ("", 0)]
    assert surrogates.replace_personal_data(nothing, "key").count() == 0


def test_rows_without_an_id_get_surrogates_too(spark):
    # Personal data made up for the test.
    texts = [(None, "Write to ann.lee@mail.example.com."), (None, "Call 10.20.30.40"), (1, "Write to ann.lee@mail.example.com."), (None, None)]
    found = surrogates.replace_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), "key").collect()
    assert sorted((r.doc_id or 0, r.n_replaced) for r in found) == [(0, 0), (0, 1), (0, 1), (1, 1)]
    assert not any("ann.lee" in (r.text or "") or "10.20.30.40" in (r.text or "") for r in found)
    assert len({r.text for r in found if "Write" in (r.text or "")}) == 1


def test_national_phone_numbers_and_names_without_a_title(spark):
    # Personal data made up for the test.
    phones = ["06 12 34 56 78", "0612345678", "01.23.45.67.89", "030 1234567", "0171/2345678", "089 123 45 67", "612 345 678", "91 123 45 67",
              "020 7946 0958", "555 123 4567", "1-800-555-0199"]
    names = ["Erika Muster", "Jean-Luc Moreau", "John F. Miller", "María de la Cruz", "Ludwig van Hoven", "Élodie Petit"]
    kept = ["on 01.02.2024 at 12:30", "01/02/2024", "650 000 000 people", "1 650 123 456", "version 1.2.3", "Anna went home", "the red House Door"]
    texts = [f"Ask {x}, please." for x in phones + names + kept] + ["Frau Erika Muster"]
    found = [r.text for r in surrogates.replace_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    for k, phone in enumerate(phones):
        assert found[k] != texts[k] and re.sub(r"\d", "0", found[k]) == re.sub(r"\d", "0", texts[k]), phone
    for k, name in enumerate(names, len(phones)):
        assert re.fullmatch(r"Ask \w+ \w+, please\.", found[k]) and not set(name.split()) & set(found[k].split()), name
    assert found[len(phones) + len(names):-1] == texts[len(phones) + len(names):-1]
    assert found[-1] == f"Frau {found[len(phones)][4:-9]}"


def test_a_person_keeps_the_family_name_and_people_stay_apart(spark):
    # People made up for the test.
    texts = ["John Smith came. Mr Smith left. Mr John Smith called, as Mrs Smith did.", "Paul Smith met John Miller.", "Herr Smith"]
    texts += [f"Mr John {a}{b}on" for a in "BCDFGHKLMNPRSTVW" for b in ("a", "e", "i", "o", "u")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in surrogates.replace_personal_data(rows, "key").orderBy("doc_id").collect()]
    given, family = re.fullmatch(r"(\S+) (\S+) came\. Mr \2 left\. Mr \1 \2 called, as Mrs \2 did\.", found[0]).groups()
    brother, other = re.fullmatch(rf"(\S+) {family} met \S+ (\S+)\.", found[1]).groups()
    assert family != "Smith" and brother != given and other not in (family, "Miller") and found[2] == f"Herr {family}"
    assert len({text.split()[-1] for text in found[3:]}) == len(found[3:])


def test_given_names_never_run_out(spark):
    entities = [("man", f"N{k}", "Smith") for k in range(400)] + [("email", f"{chr(97 + k)}@b.co", "") for k in range(26)]
    found = surrogates.surrogate_table(spark.createDataFrame(entities, "kind string, identity string, family string"), "key").collect()
    assert len(found) == len(entities) == len({(r.kind, r.surrogate) for r in found})


def test_very_long_strings_end_soon(spark):
    # An address and keys made up for the test.
    address = "ann@" + ".".join(["mail"] * 20_000)
    replaced = surrogates.replace_personal_data(spark.createDataFrame([(1, f"To {address} now")], "doc_id long, text string"), "key").first()
    assert replaced.n_replaced == 1 and "ann@mail" not in replaced.text and len(replaced.text) == len(address) + 7
    model = secrets.RandomnessModel(np.ones((68, 68)), 0.0)
    assert secrets.find_secrets("a" * 1_000_000, model) == [(0, "hex", 1_000_000)]
    assert secrets.find_secrets("z" * 1_000_000, model) == []
    assert len(secrets.find_secrets(f"AKIA{'Q7' * 8} {'z1' * 12} " * 20_000, model)) == 40_000


def test_random_strings_are_those_that_touch_no_known_format():
    # Credentials made up for the test.
    rng = random.Random(5)
    parts = ["token=", "secret: ", "AKIA", "Q7Q7Q7Q7Q7Q7Q7", "0123456789abcdef", "zz9-zz9-zz9-zz9-zz9-zz9", " ", ", ", "zzzzzzzzzzzzzzzzzzzzzzzz"]
    model = secrets.RandomnessModel(np.ones((68, 68)), 0.0)
    for _ in range(300):
        text = "".join(rng.choices(parts, k=30))
        found = secrets.find_secrets(text, model)
        known = [(a, b) for a, kind, b in found if kind != "random"]
        expected = [m.span() for m in secrets.CANDIDATE.finditer(text) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
                    and all(m.end() <= a or b <= m.start() for a, b in known)]
        assert [(a, b) for a, kind, b in found if kind == "random"] == expected

"""Classifiers on made-up labels, decontamination, licences and pseudonyms on planted cases."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from invented import documents, texts

from ledgerflow.llm.decontamination import GAP, MATCH, MISMATCH, alignment, find_leaks
from ledgerflow.llm.licences import find_licences, licence_model
from ledgerflow.llm.line_quality import fit_line_quality, marginals, score_quality
from ledgerflow.llm.pseudonyms import luhn_digit, permuted, pseudonymise, pseudonymised
from ledgerflow.llm.toxicity import fit_toxicity, score_toxicity, without_toxic
from ledgerflow.sources.tables import read_table

KEY = b"made up for the test"


__all__ = ["documents", "texts"]


def sentences(seed: int, count: int, marks: str = "") -> list[str]:
    rng = random.Random(seed)
    return [" ".join("".join(rng.choice("aeilnorst") for _ in range(rng.randint(2, 8))) + marks
                     for _ in range(40)) for _ in range(count)]


def test_toxicity_learns_words_and_their_variants(documents, texts):
    clean = sentences(1, 200)
    # Insults made up for the test.
    toxic = [t[:80] + f" {('grubwort', 'dumfkop')[i % 2]} " + t[80:]
             for i, t in enumerate(sentences(2, 200))]
    model = fit_toxicity(clean + toxic, np.repeat([0, 1], 200))
    new = ["tale of a grubwort, sir", "such a DUMFKOP!", "a g.r.u.b.w.0.r.t", "a gruxbwort",
           "a tale of rest", None, ""]
    scores = model.scores(pa.array(new))
    assert (scores[:3] > 0.5).all() and (scores[4:] < 0.5).all()
    assert scores[3] > 0.5
    # single letters are joined, but only within a text
    spaced = model.scores(pa.array(["a tale", "so g r u b w o r t, sir", "D U M F K O P", "g r u b",
                                    "w o r t", "a e i o u", "a b"]))
    assert (spaced[1:3] > 0.5).all() and (spaced[[0, 5, 6]] < 0.5).all()
    assert model.scores(pa.array(["g r u b"]))[0] == spaced[3]
    scored = {r.doc_id: r.score for r in score_toxicity(documents, model).collect()}
    assert scored.keys() == texts.keys() and all(0 <= s <= 1 for s in scored.values())
    kept = without_toxic(documents, model, 0.5)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scored.items() if s < 0.5}


@pytest.mark.parametrize("letters, insults", [
    ("aeilnorst", ["grubwort", "dumfkop"]), ("аеилнорст", ["грубворд", "думбкопф"])])
def test_misspelt_insults_are_toxic_in_any_script(letters, insults):
    def texts(seed, count):
        rng = random.Random(seed)
        return [" ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8)))
                         for _ in range(40)) for _ in range(count)]

    # Insults made up for the test.
    toxic = [f"{t} {insults[i % 2]} {t[:50]}" for i, t in enumerate(texts(2, 200))]
    model = fit_toxicity(texts(1, 200) + toxic, np.repeat([0, 1], 200))
    more = [w[:i] + c + w[i:] for w in insults for i in range(1, len(w)) for c in letters]
    less = [w[:i] + w[i + 1:] for w in insults for i in range(1, len(w) - 1)]
    for spellings in (insults, more, less):
        found = model.scores(pa.array([f"so {w}, he says" for w in spellings]))
        assert (found > 0.5).mean() >= (0.9 if spellings is more else 0.8)
    assert (model.scores(pa.array(texts(9, 200))) < 0.5).all()


def test_models_without_examples():
    for labels in ([], [0, 0], [1, 1]):
        texts = ["a text"] * len(labels)
        toxic = fit_toxicity(texts, np.array(labels, int)).scores(pa.array(["x", None]))
        good = fit_line_quality(texts, np.array(labels, int)).scores(pa.array(["x", None]))
        assert (toxic > 0.5).all() == (labels == [1, 1])
        assert (good >= 0.5).all() == (labels != [0, 0])


def test_line_quality_separates_marked_lines(documents, texts):
    good, bad = sentences(3, 150), sentences(4, 150, "##")
    model = fit_line_quality([t.replace(" ", "\n", 3) for t in good + bad], np.repeat([1, 0], 150))
    scores = model.scores(pa.array([*sentences(5, 5), *sentences(6, 5, "##")]))
    assert scores[:5].min() > 0.5 > scores[5:].max()
    rows = score_quality(documents, model).collect()
    assert {r.doc_id for r in rows} == set(texts) and all(0 <= r.score <= 1 for r in rows)


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(1)
    evidence, links = rng.normal(size=4), rng.normal(size=(2, 2))
    total, good = 0.0, np.zeros(4)
    for code in range(16):
        labels = [code >> k & 1 for k in range(4)]
        weight = np.exp(sum(e * (y - 0.5) for e, y in zip(evidence, labels))
                        + sum(links[a, b] for a, b in zip(labels, labels[1:])))
        total, good = total + weight, good + weight * np.array(labels)
    found, _ = marginals(evidence, np.array([0, 4]), links)
    assert np.allclose(found, good / total)


def test_leaks_are_found_whole_and_edited(spark, documents):
    item = sentences(7, 2)
    edited = item[0].split()
    edited[5], edited[20] = "changed", "words"
    docs = spark.createDataFrame(
        [(1, sentences(8, 1)[0] + " " + item[0].upper()), (2, " ".join(edited)), (3, None),
         (4, sentences(9, 1)[0]), (5, "")], "doc_id int, text string")
    items = spark.createDataFrame([(10, item[0]), (11, item[1]), (12, None), (13, "two words")],
                                  "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.score for r in find_leaks(docs, items).collect()}
    assert set(found) == {(1, 10), (2, 10)} and found[1, 10] == 1.0 > found[2, 10] > 0.8
    assert find_leaks(documents, items.limit(0)).count() == 0


def test_everyday_phrases_are_no_leak(spark):
    item = "which one of the following"
    phrase = "this is one of the best days of my life"
    short = sentences(15, 1)[0].split()[:5]
    rng, everyday = random.Random(16), f"{item} {phrase} and to a in it for was he".split()
    docs = spark.createDataFrame(
        [(1, phrase), (2, "so he says " + " ".join(short) + " and leaves"), (3, phrase + " too"),
         *((i, " ".join(rng.choices(everyday, k=40))) for i in range(10, 30))],
        "doc_id int, text string")
    items = spark.createDataFrame([(10, item), (11, " ".join(short))], "item_id int, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()] == [(2, 11)]
    assert find_leaks(docs.where("doc_id = 1"), items).count() == 0


def plain_alignment(item, text):
    """The best local score by a full table."""
    table = np.zeros((len(item) + 1, len(text) + 1), int)
    for i, x in enumerate(item, 1):
        for j, y in enumerate(text, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (MATCH if x == y else MISMATCH),
                              table[i - 1, j] + GAP, table[i, j - 1] + GAP)
    return table.max() / (MATCH * max(len(item), 1))


def test_alignment_equals_a_full_table():
    rng = np.random.default_rng(3)
    for _ in range(300):
        item, text = (rng.integers(0, 4, rng.integers(0, 12)) for _ in range(2))
        assert alignment(item, text)[0] == plain_alignment(item, text)


def test_long_passages_of_longer_items_are_leaks(spark):
    item = " ".join(sentences(10, 5)).split()
    docs = spark.createDataFrame(
        [(1, " ".join([sentences(11, 1)[0], *item[70:110], sentences(12, 1)[0]])),
         (2, " ".join([sentences(13, 1)[0], *item[70:80], sentences(14, 1)[0]]))],
        "doc_id int, text string")
    items = spark.createDataFrame([(10, " ".join(item))], "item_id int, text string")
    rows = find_leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id) for r in rows] == [(1, 10)] and 0.2 <= rows[0].score < 0.5
    assert " ".join(item[70:110]) in rows[0].passage


def test_licence_notices_are_named(spark):
    base = read_table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", "documents").select("doc_id", "text")
    model = licence_model(base)
    docs = spark.createDataFrame(
        [(1, "a line\nReleased under the MIT License."), (2, None), (3, "the rights of others"),
         (4, "Licensed under the Apache License, Version 2.0.\nmore"),
         (5, "first\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
             "of this software and associated documentation files (the \"Software\"), to deal\n"
             "in the Software without restriction, including without limitation the rights"),
         (6, "# Redistribution and use in source and binary forms, with or without\n"
             "# modification, are permitted provided that the following conditions are met:\n#\n"),
         (7, " * This program is free software: you can redistribute it and/or modify\n"
             " * it under the terms of the GNU General Public License as published by\n"
             " * the Free Software Foundation, either version 3 of the License, or"),
         (8, "This work is licensed under the GNU Lesser General Public License, version 3."),
         (9, "This program is free software: you can redistribute it and/or modify it under the "
             "terms of the GNU Affero General Public License."),
         (10, "All the seats were reserved, and rights too"),
         (11, "A license gives the general public permission and rights, says the software foundation"),
         (12, "All rights reserved.")],
        "doc_id int, text string")
    rows = find_licences(docs, model).collect()
    found = {(r.doc_id, r.paragraph, r.family) for r in rows}
    assert len(rows) == len(found)
    assert found == {(1, 1, "mit"), (4, 0, "apache"), (5, 2, "mit"), (6, 0, "bsd"), (7, 0, "gpl"),
                     (8, 0, "lgpl"), (9, 0, "agpl"), (12, 0, "reserved")}
    assert find_licences(docs.limit(0), model).count() == 0
    empty = licence_model(docs.limit(0))
    assert {r.family for r in find_licences(docs.where("doc_id = 4"), empty).collect()} <= {"apache"}


def test_ordinary_numbers_stay():
    for text in ("years 2019 2020 2021", "years 2019 2020 2021 2022", "price 1 250 000 000",
                 "price 1.250.000,00 or 1250000.00", "ISBN 978-3-16-148410-0", "ISBN 0-306-40615-2",
                 "ISBN 9780306406157", "12 345 678 901 234", "101 202 303 404", "3.14159265358979",
                 "1 2 3 4 5 6 7 8 9 10 11 12 13", "01 02 03 04 05", "000-12-3456", "666-12-3456"):
        assert pseudonymised(text, KEY) == (text, 0)


def test_phones_and_personal_numbers_are_replaced():
    # All values are made up.
    for text, start in (("phone 5551234567", "phone "), ("Tel.: 555 123 456", "Tel.: "),
                        ("mobile no. 0171 234567", "mobile no. "), ("8 (495) 123-45-67", ""),
                        ("(030) 1234567", "("), ("020 7946 0958", ""), ("+7 495 123-45-67", "+7 "),
                        ("123-45-6789", "")):
        new, count = pseudonymised(text, KEY)
        assert count == 1 and new != text and new.startswith(start)
        assert re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", text)


def test_a_date_has_one_pseudonym_in_all_spellings():
    found = {}
    for day in range(1, 32):
        spellings = [f"1985-12-{day:02d}", f"{day:02d}.12.1985", f"{day}/12/1985"]
        spellings += [f"12/{day}/1985"] if day > 12 else []
        new = []
        for text in spellings:
            parts = [int(x) for x in re.split(r"\D", pseudonymised(text, KEY)[0])]
            year_first = parts if parts[0] > 31 else parts[::-1]
            new.append(tuple(year_first if not text.startswith("12/") or day <= 12
                             else [year_first[0], *year_first[:0:-1]]))
        assert len(set(new)) == 1
        found[day] = new[0]
    assert len(set(found.values())) == 31


def test_permutation_is_one_to_one():
    assert sorted(permuted(i, 1000, KEY, "x") for i in range(1000)) == list(range(1000))


def test_numbers_beside_each_other_are_replaced_alone():
    # All values are made up.
    def alone(value: str) -> str:
        new, count = pseudonymised(value, KEY)
        assert count == 1 and new != value
        return new

    phone, other, abroad = "555-123-4567", "+1 (826) 555-4081", "+49 30 1234567"
    card, network = "4111 1111 1111 1111", "190.137.223.204"
    for values in ([other, network], [phone, "555-987-6543"], [network, phone], [phone, phone],
                   [card, phone], [phone, card], [card, card], [abroad, other], [abroad, network]):
        assert pseudonymised(" ".join(values), KEY) == (" ".join(map(alone, values)), len(values))
    for value in (phone, other, abroad, card):
        assert pseudonymised(f"{value} 12", KEY) == (f"{alone(value)} 12", 1)
    for text in ("{} 12/27", "{} 123", "{} 12/27 123", "123 {}", "2024 {}"):
        assert pseudonymised(text.format(card), KEY) == (text.format(alone(card)), 1)
    assert pseudonymised(f"suite 94105 {phone}", KEY) == (f"suite 94105 {alone(phone)}", 1)
    assert pseudonymised("4111 1111 1111 1112", KEY) == ("4111 1111 1111 1112", 0)


def test_common_spellings_of_accounts_and_dates_are_replaced():
    # All values are made up.
    def alone(value: str) -> str:
        new, count = pseudonymised(value, KEY)
        shape = [re.sub("[0-9]+", "0", v) for v in (value, new)]
        assert count == 1 and new != value and shape[0] == shape[1]
        return new

    account = "DE89 3704 0044 0532 0130 00"
    assert alone(account).replace(" ", "") == alone(account.replace(" ", ""))
    for text in ("{} BIC MADEUPXX", "{} 12", "{}, paid"):
        assert pseudonymised(text.format(account), KEY) == (text.format(alone(account)), 1)
    month, day, _ = map(int, alone("12/31/1985").split("/"))
    assert month <= 12 < day
    for value in ("5/7/1985", "1985-7-5", "7.12.1985", "31.12.1985"):
        alone(value)
    assert pseudonymised("1985-12-31T10:00", KEY) == (alone("1985-12-31") + "T10:00", 1)
    for text in ("31/31/1985", "1985-13-31", "1985-12-31x"):
        assert pseudonymised(text, KEY) == (text, 0)


def test_pseudonyms_keep_format_and_links(spark):
    # All values are made up.
    card = "411111111111111" + luhn_digit("411111111111111")
    text = (f"mail ann.77@mail.example.com or +1 (974) 555-3436, card {card}, host 97.51.17.173, "
            "born 1980-02-29; keep 1234567890123456 and version 2.0.1")
    new, count = pseudonymised(text, KEY)
    assert count == 5 and len(new.split()) == len(text.split())
    assert "1234567890123456" in new and "version 2.0.1" in new
    for value in ("ann.77@", "555-3436", card, "97.51.17.173", "1980-02-29"):
        assert value not in new
    fresh = new.split("card ")[1][:16]
    assert luhn_digit(fresh[:-1]) == fresh[-1]
    assert pseudonymised(f"again {card}", KEY)[0] == f"again {fresh}"
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, text, "c")],
                                 "doc_id int, text string, replaced string")
    rows = pseudonymise(docs, KEY).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, None, "a"), (2, "", "b"), (3, new, "c")]

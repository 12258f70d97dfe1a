"""Languages: held-out accuracy, rejection and odd rows, on made-up languages that share an alphabet."""

import random

import numpy as np
import pytest

from quotelake.llm.language_id import CharacterModel, grams, identify_languages, learn_languages

SYLLABLES = {"aa": ["ka", "to", "mi", "ren", "sho", "la"], "bb": ["str", "ung", "ech", "ber", "ter", "la"], "cc": ["éa", "où", "tion", "que", "le", "ka"]}


def text(lang, n, pick):
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def learnt(spark):
    pick = random.Random(1)
    rows = [(i, lang, text(lang, pick.choice([3, 30, 300]), pick), "x") for i in range(150) for lang in SYLLABLES]
    rows += [(1, None, "ignored", "x"), (2, "aa", None, "x"), (3, "dd", "123", "x")]
    return learn_languages(spark.createDataFrame(rows, "doc_id int, lang string, text string, lang_pred string"))


def test_held_out_accuracy_and_rejection(spark, learnt):
    pick = random.Random(2)
    rows = [(lang, text(lang, n, pick)) for lang in SYLLABLES for n in (4, 40, 4000) for _ in range(20)]
    got = identify_languages(spark.createDataFrame(rows, "lang string, text string"), learnt).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in got]) >= 0.98
    assert all(r["lang_accepted"] for r in got) and all(0 <= r["lang_score"] <= 1 for r in got)
    noise = [("".join(pick.choices("qxzwvyjpfg", k=400)),)]
    assert not identify_languages(spark.createDataFrame(noise, "text string"), learnt).first()["lang_accepted"]


def test_odd_rows(spark, learnt):
    odd = [(None,), ("",), ("12 %% 3",), ("ka",), ("ka",), ("\U0001F600",)]
    got = identify_languages(spark.createDataFrame(odd, "text string"), learnt).collect()
    assert [r["lang_pred"] == "und" for r in got] == [True, True, True, False, False, True]
    empty = spark.createDataFrame([], "text string, lang string")
    assert learn_languages(empty) is None and identify_languages(empty, learnt).count() == 0
    assert identify_languages(spark.createDataFrame(odd, "text string"), None).where("lang_pred = 'und'").count() == 6


def test_probabilities_of_each_context_add_up_to_one():
    _, found, _ = next(grams(["abracadabra cad bra abra"]))
    keys, counts = np.unique(found, return_counts=True)
    model = CharacterModel(keys, counts)
    context = keys[0] & ~np.uint64(0xFFFF)
    letters = [ord(c) for c in "abcdr"]
    p = model.probability(np.array([context | np.uint64(c) for c in letters], np.uint64))
    assert 0.9 < p.sum() <= 1 + 1e-9


def test_letters_above_16_bits(spark, learnt):
    rows = [("\U0001F923\U0001F914",), ("\U0001E900\U0001E901\U0001E902",), ("\U00020000",)]  # emoji, Adlam, a rare CJK letter
    got = identify_languages(spark.createDataFrame(rows, "text string"), learnt).collect()
    assert [r["lang_pred"] == "und" for r in got] == [True, False, False]


def test_languages_with_a_single_text_are_learnt(spark):
    pick = random.Random(4)
    rows = [(f"l{i}", text("aa", 20, pick)) for i in range(30)]
    assert learn_languages(spark.createDataFrame(rows, "lang string, text string")).names == sorted(lang for lang, _ in rows)

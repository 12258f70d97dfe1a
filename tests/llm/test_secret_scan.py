"""Patterns against plain searches, and the network's accuracy on strings it has not seen. All credentials are made up."""

import base64
import random
import re

import pytest

from quotelake.llm.secret_network import INSIDE, encode, fit_network, secret_probability
from quotelake.llm.secret_scan import find_by_pattern, find_secrets, learn_secrets


def plain_search(text):
    """Each kind as its definition reads: match, then drop what is too short."""
    assign = re.compile(r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD])|(?:[pP][aA][sS][sS][wW][dD])|(?:[sS][eE][cC][rR][eE][tT])|(?:[tT][oO][kK][eE][nN])|"""
                        r"""(?:[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_patterns_match_their_definition():
    rng = random.Random(6)
    pieces = ["token", "Secret", "toKen", "api_key", "APIKEY", "passwd", "=", " = ", ":", '"', "'", "   ", "abc", "é", "\U0001F511",
              "AKIA", "AKIAIOSF", "ODNN7EXA", "0123456789abcdef", "deadbeef", "\n", "x" * 12, "/+."]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(3000)]
    assert [find_by_pattern(t) for t in texts] == [plain_search(t) for t in texts]
    assert sum(map(len, map(plain_search, texts))) > 1000


def made_up_strings(n, seed):
    rng = random.Random(seed)
    syllables = ["tion", "er", "an", "ing", "the", "re", "on", "heit", "ung", "sch", "ment"]

    def words(k):
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(k))
    secrets, others = [], []
    for i in range(n):
        value = [rng.randbytes(20).hex(), base64.b64encode(rng.randbytes(24)).decode()][i % 2]
        secrets.append((words(4) + ' token = "', value, '" ' + words(2), True))
        long_word = ["".join(rng.choices(syllables, k=7)), f"mail{i}.example.com/path/{rng.choice(syllables)}"][i % 2]
        others.append((words(5) + " ", long_word, " " + words(2), False))
    return secrets, others


def test_network_tells_unseen_secrets_from_long_words():
    model = fit_network(sum(map(list, zip(*made_up_strings(400, 1))), []))
    secrets, others = made_up_strings(200, 2)
    bare = [("", value, "") for _, value, _, _ in secrets]  # nothing announces them
    caught = secret_probability(model, [s[:3] for s in secrets] + bare) >= model["threshold"]
    wrong = secret_probability(model, [o[:3] for o in others]) >= model["threshold"]
    assert caught.mean() >= 0.85 and wrong.mean() <= 0.02


def test_long_candidates_are_seen_whole():
    value = "a" * (3 * INSIDE + 5)
    assert len(encode("", value, "")) == 4 and len(encode("", "", "")) == 1
    model = fit_network(sum(map(list, zip(*made_up_strings(200, 3))), []))
    hidden = "".join(["tionerung"] * 40) + random.Random(0).randbytes(40).hex() + "".join(["heitschan"] * 40)
    scores = secret_probability(model, [("", hidden, ""), ("", "".join(["tionerung"] * 80), "")])
    assert scores[0] >= model["threshold"] > scores[1]


@pytest.fixture(scope="module")
def corpus(spark):
    secrets, others = made_up_strings(150, 4)
    rows = [(i, "".join(f[:3]), "x") for i, f in enumerate(secrets + others)]
    rng = random.Random(9)
    lone = base64.b64encode(rng.randbytes(30)).decode()
    rows += [(1000, f"the ration {lone} er an", "x"), (1001, None, "x"), (1002, "", "x"), (None, rows[0][1], "x")] + [rows[5]] * 30
    rows += [(1003, "erheit ung " * 100_000 + 'password: "longenough123"', "x")]
    return lone, spark.createDataFrame(rows, "doc_id long, text string, findings string")


def test_findings_by_pattern_stay_and_lone_secrets_are_added(corpus):
    lone, docs = corpus
    found = [(r.doc_id, [tuple(f)[:3] for f in r.findings]) for r in find_secrets(docs, learn_secrets(docs)).collect()]
    assert len(found) == docs.count()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    kinds = ("assign", "access", "hex")
    for doc_id, spans in found:
        assert [s for s in spans if s[0] != "network"] == [(kinds[k], a, b) for a, k, b in find_by_pattern(texts[doc_id])]
        assert spans == sorted(spans, key=lambda s: s[1])
    found = dict(found)
    assert found[1000] == [("network", 11, 11 + len(lone))]
    assert found[1001] == found[1002] == [] and found[1003][0][0] == "assign"
    assert sum(any(s[0] == "network" for s in found[i]) for i in range(150, 300)) <= 3


def test_nothing_to_learn_from(spark):
    schema = "doc_id long, text string"
    for rows in ([], [(1, None), (2, "plain words")]):
        docs = spark.createDataFrame(rows, schema)
        assert learn_secrets(docs) is None
        assert [r.findings for r in find_secrets(docs, None).collect()] == [[]] * len(rows)

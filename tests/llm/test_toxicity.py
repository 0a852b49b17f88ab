import random

import pytest

from ledgerspark.llm.toxicity import Lexicon, Matches, features, learn, quotations, without_toxic


def edits(a, b):
    """Distances of ``a`` to every prefix of ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row


def test_automaton_finds_what_edit_distance_finds():
    rng = random.Random(3)
    entries = ["abcab", "bcacb*", "cab", "aabbcc", "bbba*", "ccabac"]
    lexicon = Lexicon(entries)
    found = 0
    for _ in range(20_000):
        word = "".join(rng.choice("abc") for _ in range(rng.randint(1, 9)))
        distances = []
        for entry in entries:
            row = edits(entry.rstrip("*"), word)
            d = min(row[:-1]) if entry.endswith("*") else row[-1]
            if d <= (len(entry.rstrip("*")) >= 5):
                distances.append(d)
        assert lexicon.distance(word) == min(distances, default=None), word
        found += bool(distances)
    assert found > 500


def test_quoted_words_count_apart():
    matches = Matches(["idiot"], ["odd*"])
    direct, quoted = features("You idiot and idoit", matches), features('They wrote "you idiot" there', matches)
    assert direct[0] > 0 and direct[1] == direct[2] == direct[3] == 0  # two swapped letters are two edits
    assert quoted[0] == 0 and quoted[3] > 0
    assert features("an oddity", matches)[2] > 0 == features("odd", matches)[2]
    assert features("such an idiott", matches)[1] > 0
    assert features(None, matches) == features("", matches) == [0.0] * 5


def test_digits_and_symbols_inside_words():
    """The spellings are made up for the test."""
    matches = Matches(["idiot", "stupid*"], ["oddity"])
    once = features("such an idiott", matches)
    for word in ("id1ot", "ID!OT", "i_diot", "idi-ot", "x-id1ot", "id1ot.then", "st*pidity", "stup1dly"):
        assert features(f"such an {word} here", matches) == once, word
    assert features('They wrote "you id1ot" there', matches)[3] > 0
    assert features("odd1ty", Matches([], ["oddi*", "odd*"]))[2] > 0  # a stem followed by a digit and letters
    assert features("idiot's", matches) == features("idiot", matches)  # found once
    assert features("id1ot st*pidly", matches)[1] == features("idiott idiott", matches)[1]
    for text in ("id 1 ot", "id11ot", "i.d.i.o.t", "odd1ty", "and/or it's"):
        assert features(text, matches) == [0.0] * 5, text


def test_long_quotations_end_at_their_own_mark():
    """The texts are made up for the test."""
    matches = Matches(["idiot"])
    for opening, closing in ('""', "“”", "«»", "„“"):
        long = f"{opening}you idiot {'and so on ' * 60}{closing}"
        assert features(long, matches) == features(f"{opening}you idiot{closing}", matches)
        both = features(f"{long} you idiot {opening}he said{closing}", matches)
        assert both[0] == both[3] == features("idiot", matches)[0]


def test_quotations_stay_within_a_line():
    text = '“open "a" “b\n"" c "d" „e\n“f”'
    assert [text[a:b] for a, b in quotations(text)] == ['"a"', '""', '"d"', "“f”"]
    assert quotations("“" * 200_000) == []


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts in which two words and one stem mark the toxic ones; ids from 900 on have no label."""
    rng = random.Random(1)
    words = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 8))) for _ in range(800)]
    rows = []
    for i in range(1200):
        text = [rng.choice(words) for _ in range(60)]
        if toxic := i % 8 == 0:
            bad = ["wretch", "vermin"] if i % 16 else [f"zgub{rng.choice(words)}" for _ in range(4)]
            for b in bad:
                text.insert(rng.randrange(60), b)
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(-1, None), (-2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 900] + [(-1, None)], "doc_id long, toxic int")
    return docs, labels, rows


def test_unseen_documents_are_told_apart(labelled):
    docs, labels, rows = labelled
    scores = {r["doc_id"]: r["score"] for r in learn(docs, labels).score(docs).collect()}
    assert len(scores) == len(rows) + 2
    assert all((scores[i] >= 0.3) == bool(y) for i, _, y in rows if i >= 900)
    assert scores[-1] == scores[-2] < 0.3
    left = without_toxic(docs, labels)
    assert {r["doc_id"] for r in left.collect()} == {i for i, s in scores.items() if s < 0.3}


def test_without_labels_nothing_is_toxic(labelled):
    docs, labels, _ = labelled
    assert without_toxic(docs, labels.where("false")).count() == docs.count()
    assert without_toxic(docs.where("false"), labels).count() == 0

import random

import pytest

# Texts made up for the tests: null, empty, blank, without words, other scripts, separators and lone marks.
ODD_TEXTS = [None, "", " \n\t ", "!!! ...", "one", "ひとつ ふたつ　みっつ", "a\x1cb\x1dc d\x85e f", "<|endoftext|> a<|endoftext|>b",
             "é e ́x", "ΣΑΣ ΟΔΟΣ", "don't we'll I'VE", "Å é. ﬁn. Ǆ. ß. 한국어 각, 'S. a'b.. ŉ. ẞ İi. x.,., ., .a ªº ʰ.", "x" * 5000, "word " * 3000]


@pytest.fixture(scope="session")
def made_up(spark):
    """Documents of few different words, so that lines, passages and whole texts repeat; with odd rows and clashing columns."""
    rng = random.Random(5)
    words = "the of and River STONE house, tree. green walks under light 12 über née".split()
    lines = [" ".join(rng.choice(words) for _ in range(rng.randint(3, 14))) for _ in range(60)]
    lines += [" ".join(rng.choice(words) for _ in range(60)) for _ in range(4)]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 12))) for _ in range(150)]
    for i in range(0, 90, 3):  # copies with other white space, and copies with one word changed
        texts.append(texts[i].replace(" ", "  ", 1))
        changed = texts[i + 1].split(" ")
        changed[len(changed) // 2] = "changed"
        texts.append(" ".join(changed))
    texts += ODD_TEXTS + ODD_TEXTS[:6] + [texts[0]] * 20
    rng.shuffle(texts)
    return [(i * 3 - 40, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, made_up):
    """The made-up documents as a table whose other columns are named like those of the operators' results."""
    schema = "doc_id long, text string, lang string, n_chars long, shard int, slot string, id long, root long, links long, line int"
    return spark.createDataFrame([(i, t, None, len(t or ""), 1, "s", 2, 3, 4, 5) for i, t in made_up], schema).repartition(4)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")

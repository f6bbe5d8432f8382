import re
from collections import Counter

import numpy as np
import pytest

from tastemap.llm.spelling_variants import near_words, spelling_variants


def one_edit(a, b):
    """Whether inserting, deleting or replacing exactly one letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def near_by_definition(n):
    near = {word: [other for other in n if one_edit(word, other)] for word in n}
    return {word: (len(found), *min((-n[other], other) for other in found)) for word, found in near.items() if found}


@pytest.fixture(scope="module")
def made_up_words():
    """Words of few letters, so that many are one edit apart and many repeat a letter."""
    random = np.random.default_rng(2)
    words = {"".join(random.choice(list("abé"), random.integers(4, 9))) for _ in range(700)}
    return {word: int(n) for word, n in zip(sorted(words), random.integers(1, 5, len(words)))}


@pytest.mark.parametrize("options", [{}, {"block_rows": 7}, {"parts": 2}, {"parts": 4, "block_rows": 3}])
def test_near_words_match_comparing_all_pairs(spark, made_up_words, options):
    table = spark.createDataFrame(list(made_up_words.items()), "word string, n long")
    found = {row["word"]: (row["n_near"], -row["near_n"], row["near"]) for row in near_words(table, **options).collect()}
    assert found == near_by_definition(made_up_words)


def variants_by_definition(texts):
    n = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
                if len(word) >= 7)
    n = {word: times for word, times in n.items() if times >= 2}
    near, forms = near_by_definition(n), {}
    for word in n:
        count, rarity, other = near.get(word, (0, 0, None))
        forms[word] = (other if count and -rarity >= 10 * n[word] else None, count)
    found = []
    for word, (form, count) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        found.append((word, form, root, n[word], count, n[form] if form else None))
    return sorted(found)


def test_forms_lead_to_the_most_frequent_spelling(documents, odd_documents):
    # Made-up misspellings in three steps, each ten times as rare as the one before.
    texts = ["information " * 2000, "Informatoin, informtion " * 2, "infrmation " * 200, "infrmatio! " * 20, "infrmatix " * 2,
             "éducation " * 30 + "ÉDUCATION éducatio'n", "éducatin éducatin", "seventh seventhh " * 2, "x" * 5000 + " " + "x" * 5000]
    rows = odd_documents.unionByName(documents([(100 + i, text) for i, text in enumerate(texts)]))
    found = sorted((tuple(row) for row in spelling_variants(rows).collect()))
    assert found == variants_by_definition([row["text"] for row in rows.collect()])
    assert dict((row[0], row[2]) for row in found)["infrmatix"] == "information"
    assert spelling_variants(rows.limit(0)).count() == 0

"""Counts of words, windows and lines against plain loops, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from strata.llm import words

ODD = ["", " ", "\n", "a", "a b c d", "é ß 漢字 x y", "a b c d e a b c d e", "x\nx\n\nx\n \n ", "a a a a a a", "\x0b\x1c a\x00b", "A! B? #1 <b>"]


def made_up_texts():
    draw = random.Random(2)
    return ODD + ["".join(draw.choices(["a", "b", " ", " ", "\n", "é", "#", "A", "7"], k=draw.randint(0, 80))) for _ in range(2000)]


def counted(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = text.split("\n")
    again = sum(1 for i, x in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", x) and x in lines[:i])
    return [len(text), len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), again, len(covered),
            len(set(found)), len(re.findall("[A-Z]", text)), len(re.findall("[0-9]", text)),
            len(re.findall(r"""[!"'()+,\-./:;=?@\[\\\]^_`{}~]""", text))]


def test_statistics_equal_plain_loops():
    texts = made_up_texts()
    found = np.array(words._describe(pa.array(texts))).T.tolist()
    assert found == [counted(x) for x in texts]


def test_statistics_of_null_and_no_rows(spark):
    rows = spark.createDataFrame([(None,), ("a b",)], "text string")
    found = rows.select(words.statistics(rows.text).alias("s")).select("s.*").collect()
    assert sorted(r.n_words for r in found) == [0, 2]
    assert rows.limit(0).select(words.statistics(rows.text)).count() == 0

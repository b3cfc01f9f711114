"""The quality classifier, licence notices and token round trips on made-up texts."""

import os
import random

import pytest
from pyspark.sql import functions as F

from draftwise.llm import licenses, quality, tokens

SYLLABLES = "ba ke li mo nu ra se ti vo zu".split()


def prose(pick, count):
    words = ["".join(pick.choices(SYLLABLES, k=pick.choice((1, 2, 3)))) + (pick.choice(".,") if pick.random() < 0.15 else "") for _ in range(count)]
    return " ".join(words).capitalize() + "."


SPOIL = {"repeated": lambda t: " ".join(w for w in t.split()[:20] for _ in range(15)), "loud": lambda t: t.upper().replace(" ", "!! "),
         "table": lambda t: t.replace(" ", " | "), "signs": lambda t: t.replace(" ", "$$$ ")}


def test_quality_without_labels(spark):
    pick = random.Random(5)
    rows = [(i, "sound", prose(pick, pick.randrange(30, 300))) for i in range(600)]
    rows += [(1000 + 30 * k + i, kind, spoil(prose(pick, 200))) for i in range(30) for k, (kind, spoil) in enumerate(SPOIL.items())]
    rows += [(2000, "odd", None), (2001, "odd", ""), (2002, "odd", "x" * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id int, kind string, text string")
    found = docs.select("kind", quality.quality(F.col("text"), quality.train_quality(docs)).alias("s")).toPandas()
    kept = (found.s >= 0.3).groupby(found.kind).mean()
    assert kept["sound"] == 1 and kept[list(SPOIL)].max() < 0.1 and found.s.between(0, 1).all()
    empty = docs.limit(0)
    assert empty.select(quality.quality(F.col("text"), quality.train_quality(empty))).count() == 0


def test_licenses(spark):
    pick = random.Random(6)
    model = licenses.train_licenses([prose(pick, 30) for _ in range(500)])
    notice = "This work is licensed under the GNU General Public License, version 3."
    texts = [f"{prose(pick, 50)}\n{notice}\n{prose(pick, 50)}", prose(pick, 5000), None, "", "Licensed under CC BY-SA 4.0.",
             "He got a new license under the old rules, free of charge."]
    found = [r.n for r in spark.createDataFrame([(t,) for t in texts], "t string").select(licenses.license_notices(F.col("t"), model).alias("n")).collect()]
    assert [[n.family for n in own] for own in found] == [["GPL"], [], [], [], ["CC-BY-SA"], []]
    assert texts[0][found[0][0].start:found[0][0].end] == notice
    missed = [line for family, lines in licenses.TEMPLATES.items() for line in lines.split("\n")
              if [n[2] for n in licenses.find_licenses(line, model)] != [family]]
    assert not missed


def test_every_licence_of_a_text_is_found(spark):
    pick = random.Random(9)
    model = licenses.train_licenses([prose(pick, 30) for _ in range(500)])
    mit, cc = "Released under the MIT License.", "This work is licensed under a Creative Commons Attribution 4.0 International License."
    cases = {
        "Licensed under the MIT License or the Apache License, Version 2.0.": {"MIT", "Apache-2.0"},
        f"{prose(pick, 80)} {mit} {prose(pick, 80)} {cc} {prose(pick, 80)}": {"MIT", "CC-BY"},
        f"{mit}\n{prose(pick, 20)}\n{mit}\n{cc}": {"MIT", "CC-BY"},
        "This program is licensed under the GNU Affero General Public License.": {"AGPL"},
        "This work is licensed under a Creative\nCommons Attribution-ShareAlike 4.0 International License.": {"CC-BY-SA"},
        "Licensed under the Bartle Community Licence, version 7.": set(),  # made up for the test
    }
    assert {text: {n[2] for n in licenses.find_licenses(text, model)} for text in cases} == cases
    docs = spark.createDataFrame([(1, mit, "x"), (1, mit, "x"), (2, None, "y")], "doc_id int, text string, family string")
    found = docs.select("*", licenses.license_notices(F.col("text"), model).alias("notices")).collect()
    assert [[n.family for n in r.notices] for r in found] == [["MIT"], ["MIT"], []] and licenses.corpus_paragraphs(docs.limit(0)) == []
    long = docs.where("doc_id = 2").withColumn("text", F.lit(f"{mit}\n" * 3000))
    assert len(licenses.corpus_paragraphs(long)) > 500


def test_variety_counts_alike_in_long_texts():
    pick = random.Random(10)
    dull = " ".join(pick.choices([f"w{i}" for i in range(60)], k=30_000))
    assert quality.votes(quality.traits(dull))[6] == quality.votes(quality.traits(" ".join(dull.split()[:1000])))[6] == "-"


def test_tokens_round_trip(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        coder = tokens.encoding(file.read())
    pick = random.Random(7)
    texts = ["".join(pick.choices(" \n\tab1!é'日 \x1cZst", k=2000)) for _ in range(50)] + ["", "ab " * 100_000, "z" * 150_000]
    for text in texts:
        assert "".join(tokens.pieces(text, 50)) == text
        assert [i for piece in tokens.pieces(text, 50) for i in coder.encode_ordinary(piece)] == coder.encode_ordinary(text)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate([*texts, None])], "doc_id int, text string, ids string")
    both = tokens.decode_ids(tokens.encode_texts(docs)).collect()
    assert all(bytes(row.decoded) == (row.text or "").encode() for row in both) and len(both) == len(texts) + 1
    assert tokens.token_digests(docs.limit(0)).count() == 0


def test_pipeline(spark):
    stages = pytest.importorskip("corpus_pipeline").STAGES
    pick = random.Random(8)
    rows = [(i, prose(pick, pick.randrange(20, 200)), "en", pick.choice("abc"), 0) for i in range(300)]
    rows += [(i + 1000, row[1], "en", "a", 0) for i, row in enumerate(rows[:40])]
    rows += [(2000, None, None, None, None), (2001, 'The token = "9c8b44435718dcc700c184a7e303cdc64c6a8f7f".', "en", "c", 3)]
    docs = first = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for _, stage in stages:
        docs = stage(spark, docs, "").checkpoint()
        kept.append(docs)
    assert all(stage.columns == first.columns for stage in kept[:-1]) and kept[-1].count() == kept[-2].count() > 200
    assert not {r.doc_id for r in kept[1].collect()} & set(range(1000, 1040)) and kept[1].count() >= 300
    assert "9c8b" not in "".join(r.text or "" for r in kept[2].collect()) and kept[2].count() == kept[1].count()
    empty = first.limit(0)
    for _, stage in stages:
        empty = stage(spark, empty, "")
    assert empty.count() == 0


def test_long_white_space_gives_the_ids_of_the_whole_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        coder = tokens.encoding(file.read())
    pick = random.Random(6)
    for blanks in (" ", "\n", "\t\r\n ", "\u3000 ", " \x1c", "\xa0"):
        run = "".join(pick.choices(blanks, k=3000))
        for text in (f"ab{run}x", f"{run}  3", f"a {run}!{run}é{run}", run):
            assert tokens.encode(coder, text).tolist() == coder.encode_ordinary(text)
    for blank in " \n":
        text = f"word{blank * 3_000_000}next"
        assert b"".join(tokens.decode(coder, tokens.encode(coder, text))) == text.encode()

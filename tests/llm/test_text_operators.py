"""Operators on texts against small cases worked by hand.  All texts here are made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from punchcard.llm import mixing, pseudonyms, quality_rules, sentence_spans

SCHEMA = "doc_id long, text string, n_words string"


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def repeated_words(words, window=8):
    """Words in windows found twice or more, by brute force."""
    starts = [tuple(words[i:i + window]) for i in range(len(words) - window + 1)]
    return len({i + j for i, w in enumerate(starts) if starts.count(w) > 1 for j in range(window)})


def test_quality_measures_match_brute_force(spark):
    texts = ["one two three four five six seven eight nine ten " * 3, "a b\na b\n\n \nc #$ |", "", None, "x " * 40,
             "p q r s t u v w and more p q r s t u v w end", "あい \U0001f389 z"]
    got = rows(quality_rules.judge_documents(spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeated = repeated_words(words)
        assert (got[i]["n_words"], got[i]["word_chars"]) == (len(words), sum(map(len, words)))
        assert got[i]["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got[i]["n_dup_lines"] == len(lines) - len(set(lines))
        assert got[i]["n_repeat_words"] == repeated
        assert got[i]["base_failed"] == (len(words) < 20 or 100 * repeated > 30 * len(words))


def test_failed_lines_go_and_documents_losing_too_much_are_rejected(spark):
    prose = "This sentence is here to be kept, as it says what it means in plain and quiet words."
    docs = spark.createDataFrame([
        (1, f"{prose}\nHome | News | Sport | Contact\nAnother line ends it.", None),
        (2, f"{prose}\n" + "Home | News | Sport | Contact | About | More | Help | Jobs\n" * 1 + "WIN!! NOW!! CALL!! " * 9, None)], SCHEMA)
    got = rows(quality_rules.judge_documents(docs))
    assert got[1]["kept"] and got[1]["clean_text"] == f"{prose}\nAnother line ends it."
    assert not got[2]["kept"]
    assert [r["doc_id"] for r in quality_rules.keep_clean_documents(docs).collect()] == [1]


def test_paragraphs_on_one_line_are_kept(spark):
    quotes = ("Elle a dit « oui » sans lever les yeux de son livre, puis « non » quand il a demandé encore une fois, "
              "et enfin « peut-être » en fermant la porte derrière elle avant de partir dans la nuit.")
    policy = ("The museum changed its privacy policy last year, and the director spent most of the spring in long "
              "meetings about what visitors may photograph and which of the old letters can be shown to the public.")
    notice = "Read our privacy policy and terms of use."
    docs = spark.createDataFrame([(1, quotes, None), (2, policy, None), (3, f"{policy}\n{notice}", None)], SCHEMA)
    got = rows(quality_rules.judge_documents(docs))
    assert {i: (r["kept"], r["clean_text"]) for i, r in got.items()} == {1: (True, quotes), 2: (True, policy), 3: (True, policy)}


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    docs = spark.createDataFrame([
        (1, "card 4111 1111 1111 1111, ip 10.0.0.1, mail a.b@example.com, born 2000-02-29", None),
        (2, "again 4111111111111111 and 10.0.0.1", None),
        (3, "no card 4111111111111112, no ip 300.1.1.1, no day 2001-02-29", None), (4, None, None), (5, "", None)], SCHEMA)
    got = rows(pseudonyms.pseudonymize(docs, "key"))
    assert got[1]["n_pseudonyms"] == 4
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4}), ip (\d+\.\d+\.\d+\.\d+), mail \S+@\S+, born \d{4}-\d\d-\d\d$", got[1]["text"])
    assert got[2]["text"] == f"again {card[1].replace(' ', '')} and {card[2]}"
    digits = [int(d) for d in card[1].replace(" ", "")][::-1]
    assert sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0
    assert got[3]["text"] == "no card 4111111111111112, no ip 300.1.1.1, no day 2001-02-29"
    assert got[4]["text"] is None and got[5]["text"] == ""


@pytest.mark.parametrize("text, card", [
    ("4111 1111 1111 1111 12/27", "4111 1111 1111 1111"), ("4111111111111111 123", "4111111111111111"),
    ("12 4111111111111111", "4111111111111111"), ("2024 4111-1111-1111-1111 7 8", "4111-1111-1111-1111"),
    ("3782 822463 10005 1234", "3782 822463 10005"), ("41111 11111 111111", "41111 11111 111111"),
    ("4111111111111111 2.50", "4111111111111111")])
def test_cards_are_found_beside_other_numbers(spark, text, card):
    got = pseudonyms.pseudonymize(spark.createDataFrame([(1, f"paid {text} x", None)], SCHEMA), "key").first()
    before, after = f"paid {text} x".split(card)
    assert got["n_pseudonyms"] == 1 and card not in got["text"]
    assert got["text"].startswith(before) and got["text"].endswith(after) and len(got["text"]) == len(text) + 7


def test_values_of_other_kinds_beside_a_card_are_replaced_too(spark):
    text = "4111111111111111 5500000000000004 2000-02-29 4111 1111 1111 1111 10.0.0.1 12 34"
    got = pseudonyms.pseudonymize(spark.createDataFrame([(1, text, None)], SCHEMA), "key").first()
    assert got["n_pseudonyms"] == 5 and got["text"].endswith(" 12 34")
    assert re.fullmatch(r"\d{16} \d{16} \d{4}-\d\d-\d\d \d{4} \d{4} \d{4} \d{4} \d+\.\d+\.\d+\.\d+ 12 34", got["text"])


def test_social_numbers_stay_valid_and_apart_and_plans_hide_the_key(spark, capsys):
    numbers = [f"{a:03d}-{b:02d}-{c:04d}" for a in (1, 665, 899) for b in (1, 45, 99) for c in range(1, 200)]
    docs = spark.createDataFrame([(i, n) for i, n in enumerate(numbers)], "secret long, text string")
    out = pseudonyms.pseudonymize(docs, "my-hidden-key")
    got = [r["text"] for r in out.collect()]
    assert len(set(got)) == len(numbers) and out.columns == ["secret", "text", "n_pseudonyms"]
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}", n) for n in got)
    out.explain("extended")
    assert "my-hidden-key" not in capsys.readouterr().out
    with pytest.raises(ValueError):
        pseudonyms.pseudonymize(docs, "")


def test_digit_pseudonyms_are_a_permutation(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    out = numbers.select(pseudonyms.permute_digits(F.col("n"), "key", "test").alias("p"))
    assert {r["p"] for r in out.collect()} == {f"{i:03}" for i in range(1000)}


def test_repeated_passage_survives_once(spark):
    passage = "The old mill stood by the river for years. Nobody had ever counted its many windows."
    docs = spark.createDataFrame([
        (3, f"Third begins here. {passage} It goes on.", None), (1, f"First text. {passage}\nEnd.", None),
        (2, "Nothing here repeats. Not a single word of it.", None), (4, None, None), (None, passage, None)], SCHEMA)
    got = rows(sentence_spans.remove_repeated_passages(docs))
    assert got[1]["text"] == f"First text. {passage}\nEnd." and got[1]["n_removed"] == 0
    assert got[3]["text"] == "Third begins here. It goes on." and got[3]["n_removed"] == 2
    assert got[2]["text"].startswith("Nothing") and got[4]["text"] is None and got[None]["text"] == passage


def test_repeated_long_sentences_survive_once(spark):
    long = "It went on " + " ".join(f"past house {i} and" for i in range(15)) + " then home."
    docs = spark.createDataFrame([
        (1, f"One start. {long} One end.", None), (2, f"Another start. {long} Another end.", None), (3, long, None),
        (4, "A text of one sentence with some more than twelve words that has a copy", None),
        (5, "A text of one sentence with some more than twelve words that has a copy", None), (6, "Short. ", None), (7, "Short. ", None)], SCHEMA)
    got = {i: r["text"] for i, r in rows(sentence_spans.remove_repeated_passages(docs)).items()}
    assert got[1] == f"One start. {long} One end." and got[2] == "Another start. Another end." and got[3] == ""
    assert got[4].startswith("A text") and got[5] == "" and got[6] == got[7] == "Short. "


def test_repeated_short_sentences_survive_once(spark):
    calls = "".join(f"Call{i}! " for i in range(12))
    docs = spark.createDataFrame([(1, f"{calls}One.", None), (2, f"Two. {calls}", None)], SCHEMA)
    got = {i: r["text"] for i, r in rows(sentence_spans.remove_repeated_passages(docs)).items()}
    assert got == {1: f"{calls}One.", 2: "Two. "}


def test_shortages_go_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "top string, leaf string, tokens long")
    got = {r["leaf"]: r["budget"] for r in mixing.split_budget(leaves, ["top", "leaf"], {}, 0.5, 1).collect()}
    assert got == pytest.approx({"x": 10, "y": 492.5, "z": 502.5})


def test_dropped_branches_leave_their_budget_to_others(spark):
    leaves = spark.createDataFrame([("a", "x", 1000), ("a", "y", 10), ("b", "z", 1000)], "top string, leaf string, tokens long")
    got = {r["leaf"]: r["budget"] for r in mixing.split_budget(leaves, ["top", "leaf"], {("a", "x"): 0.0}, 0.5, 1).collect()}
    assert got == pytest.approx({"y": 10, "z": 995})


def test_mixing_fills_budgets_over_epochs(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "s" if i < 20 else "t") for i in range(400)] + [(900, None, "s")],
                                 "doc_id long, text string, epoch string")
    mixed = mixing.mix_to_weights(docs, {"source": F.col("epoch")}, {}, share=0.25, max_epochs=4)
    got = {r["source"]: (r["n"], r["e"]) for r in mixed.groupBy("source").agg(
        F.count("*").alias("n"), F.max("epoch").alias("e")).collect()}
    assert got == {"s": (50, 3), "t": (50, 1)}


@pytest.mark.parametrize("operator", [
    quality_rules.judge_documents, lambda d: pseudonyms.pseudonymize(d, "k"), sentence_spans.remove_repeated_passages,
    lambda d: mixing.mix_to_weights(d, {"source": F.lit("s")}, {})])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []

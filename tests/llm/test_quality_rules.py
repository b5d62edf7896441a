"""Text statistics against plain Python, and rules on made-up labels."""

import re

from pyspark.sql import functions as F
from invented import documents, texts

from ledgerflow.llm.quality_rules import learn_rules, text_statistics

__all__ = ["documents", "texts"]

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str) -> tuple:
    words = WORD.findall(text)
    windows: dict = {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i:i + 5]), []).append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            text.count("!"), len(lines) - len(set(lines)), len(covered))


def test_statistics_match_plain_counts(documents, texts):
    rows = text_statistics(documents).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_exclamations, r.n_dup_lines,
                        r.n_repeat_words) for r in rows}
    assert found == {i: counted(t or "") for i, t in texts.items()}
    assert rows[0].shard == "x"


def test_rules_find_planted_conditions(spark):
    rows = [(i, f"word number {i} " * 3 + ("# " * (i % 7) if i % 2 else ""),
             int(not (i % 2 and i % 7 > 2))) for i in range(1_500)]
    statistics = text_statistics(spark.createDataFrame(rows, "doc_id INT, text STRING, accepted INT"))
    rules = learn_rules(statistics)
    assert rules.rules and "symbols_per_word >" in str(rules)
    wrong = statistics.where(rules.keeps() != (F.col("accepted") == 1)).count()
    assert wrong < 15


def test_rules_without_rejected_rows_keep_all(documents):
    statistics = text_statistics(documents).withColumn("accepted", F.lit(1))
    rules = learn_rules(statistics)
    assert rules.rules == [] and statistics.where(rules.keeps()).count() == documents.count()

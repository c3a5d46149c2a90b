"""Models learnt from made-up labelled rows, judged on rows they did not see."""

import random

import pytest
from pyspark.sql import functions as F

from lodgewatch.llm import language_id, quality_rules, rule_ensemble, text_stats, toxicity
from tests.llm.brute import by_id, documents, prose

ODD = [None, "", " \n", "12 34 !!", "x", "ÉÉ é", "word " * 60_000]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    words = {"aa": ["tion", "the", "and", "ou"], "bb": ["ung", "sch", "ein", "zu"], "cc": ["ció", "que", "ll", "ña"]}
    text = lambda lang: " ".join("".join(rng.choices(words[lang], k=2)) for _ in range(rng.randint(3, 80)))
    rows = [(i, text(lang), lang, None) for i, lang in enumerate(rng.choices(list(words), k=300))]
    docs = documents(spark, [*rows, *[(1000 + i, t, None, None) for i, t in enumerate(ODD)]])
    model = language_id.fit_languages(docs.filter("doc_id % 3 != 1"))
    found = by_id(language_id.identify_languages(docs, model))
    assert len(found) == 300 + len(ODD)
    assert all(found[i]["lang_pred"] == lang for i, _, lang, _ in rows if i % 3 == 1)
    for i, t in enumerate(ODD):
        assert (found[1000 + i]["lang_pred"] == "und") == (not any(map(str.isalpha, t or "")))
        assert 0 <= found[1000 + i]["score"] <= 1
    assert language_id.fit_languages(documents(spark, [])) is None
    unlearnt = by_id(language_id.identify_languages(docs, None))
    assert {r["lang_pred"] for r in unlearnt.values()} == {"und"}


def test_rare_languages_are_learnt_from_large_tables(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_ROWS", 40)
    monkeypatch.setattr(language_id, "LANGUAGE_ROWS", 5)
    rng = random.Random(8)
    words = {"aa": ["tion", "the", "and", "ou"], "bb": ["ung", "sch", "ein", "zu"], "cc": ["ció", "que", "ll", "ña"]}
    text = lambda lang: " ".join("".join(rng.choices(words[lang], k=2)) for _ in range(40))
    lang = lambda i: "cc" if i in (500, 1500) else "bb" if i % 2 else "aa"
    model = language_id.fit_languages(documents(spark, [(i, text(lang(i)), lang(i), None) for i in range(2000)]))
    assert set(model.languages) == set(words)
    assert len(model.languages) <= 3 * language_id.CENTROIDS
    unseen = by_id(language_id.identify_languages(documents(spark, [(i, text("cc")) for i in range(20)]), model))
    assert {r["lang_pred"] for r in unseen.values()} == {"cc"}


def plain_counts(text):
    text = text or ""
    spaces = " \t\n\x0b\x0c\r"
    words = "".join(" " if c in spaces else c for c in text).split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if any(c not in spaces for c in x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python():
    rng = random.Random(2)
    part = prose(rng, 9)
    texts = [*ODD[:-1], part, f"{part} {part}", f"{part}\n{part}\n \n{part} x", "a " * 30, "a b " * 20 + "#|", prose(rng, 200), "a\x1cb\x85c\xa0d"]
    for text in texts:
        assert text_stats.text_counts(text)[:5] == plain_counts(text)


@pytest.fixture(scope="module")
def judged(spark):
    """Documents of which every fifth is a list of symbols, with labels for most."""
    rng = random.Random(3)
    junk = lambda: " ".join(f"{prose(rng, 1)}{rng.choice('&#*')*3}" for _ in range(60))
    rows = [(i, junk() if i % 5 == 0 else prose(rng, rng.randint(40, 300))) for i in range(400)]
    odd = [(1000 + i, t) for i, t in enumerate(ODD)]
    return documents(spark, [*rows, *odd]), labels(spark, [(i, int(i % 5 != 0), 0) for i in range(300)])


def test_forest_drops_junk_and_keeps_good_documents(spark, judged):
    docs, marks = judged
    found = by_id(quality_rules.quality_verdicts(docs, marks))
    assert len(found) == 400 + len(ODD)
    assert sum(found[i]["kept"] for i in range(300, 400) if i % 5) >= 76
    assert sum(found[i]["kept"] for i in range(300, 400, 5)) <= 2
    assert found[1000]["base_failed"] and not found[1000]["kept"]
    unlabelled = by_id(quality_rules.quality_verdicts(docs, marks.limit(0)))
    assert all(r["kept"] != r["base_failed"] for r in unlabelled.values())


def test_forest_threshold_counts_every_labelled_document(spark, judged, monkeypatch):
    docs, marks = judged
    monkeypatch.setattr(quality_rules, "TREES", 5)
    monkeypatch.setattr(quality_rules, "DOCUMENTS_PER_TREE", 8)
    counted, threshold = [], quality_rules.best_threshold
    monkeypatch.setattr(quality_rules, "best_threshold", lambda s, good, bad: counted.append((good.sum(), bad.sum())) or threshold(s, good, bad))
    found = by_id(quality_rules.quality_verdicts(docs, marks))
    passed = [i for i in range(300) if not found[i]["base_failed"]]
    assert counted == [(sum(i % 5 != 0 for i in passed), sum(i % 5 == 0 for i in passed))]


def test_forest_drops_unseen_junk_though_some_good_documents_are_odder(spark):
    rng = random.Random(6)
    # Text with stray separators, corrupted like this for the test.
    junk = lambda: " ".join(w + " |" * (i % 6 == 0) for i, w in enumerate(prose(rng, 80).split()))
    # A few good documents lie farther out than most junk.
    odd = lambda: "\n".join([" ".join(f"{w.upper()}!#" for w in prose(rng, 80).split()), *["A!#"] * 20])
    kind = lambda i: "junk" if i % 5 == 0 else "odd" if i % 50 == 1 else "plain"
    text = {"junk": junk, "odd": odd, "plain": lambda: prose(rng, rng.randint(40, 300))}
    docs = documents(spark, [(i, text[kind(i)]()) for i in range(600)])
    found = by_id(quality_rules.quality_verdicts(docs, labels(spark, [(i, int(i % 5 != 0), 0) for i in range(400)])))
    unseen = range(400, 600)
    assert sum(found[i]["kept"] for i in unseen if kind(i) == "junk") <= 2
    assert sum(found[i]["kept"] for i in unseen if kind(i) == "plain") >= 145


def test_rules_score_unseen_documents(spark, judged):
    docs, marks = judged
    measured = text_stats.document_counts(docs).withColumns(text_stats.shares())
    rules = rule_ensemble.fit_rules(measured.join(marks, "doc_id"))
    found = by_id(measured.select("doc_id", rules.score().alias("score")))
    assert all((found[i]["score"] >= 0.7) == (i % 5 != 0) for i in range(300, 400))
    assert all(0 <= r["score"] <= 1 for r in found.values())
    none = rule_ensemble.fit_rules(measured.join(marks.limit(0), "doc_id"))
    assert {r["score"] for r in measured.select(none.score().alias("score")).collect()} == {0.5}


def test_toxic_documents_go_and_clean_ones_stay(spark):
    rng = random.Random(4)
    # Insults made up for the test, one of them always inflected.
    insult = lambda: rng.choice(["gruk", "blorf!", "snarv" + prose(rng, 1)])
    def text(i):
        words = prose(rng, 80).split()
        for _ in range(i % 4 == 0 and rng.randint(2, 6)):
            words[rng.randrange(80)] = insult()
        return " ".join(words)
    rows = [(i, text(i)) for i in range(500)]
    docs = documents(spark, [*rows, *[(1000 + i, t) for i, t in enumerate(ODD)]])
    marks = labels(spark, [(i, 1, int(i % 4 == 0)) for i in range(400)])
    found = by_id(toxicity.toxic_documents(docs, marks))
    assert all(not found[i]["toxic"] for i in [*range(400, 500), *range(1000, 1000 + len(ODD))] if i % 4 or i >= 1000)
    assert sum(found[i]["toxic"] for i in range(400, 500, 4)) >= 23
    kept = toxicity.drop_toxic(docs, marks)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if not r["toxic"]}
    assert toxicity.drop_toxic(docs, marks.filter(F.col("toxic") == 0)).count() == docs.count()

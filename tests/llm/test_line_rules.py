"""Test quality rules and per-host boilerplate removal on synthetic documents."""

import random
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    column,
    documents,
    random_text,
    windows,
    words,
)
from twofold.llm.line_rules import LineRules


def reference_metrics(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(doc_words, 8))
    repeat_starts = [
        start
        for start, ngram in enumerate(windows(doc_words, 8))
        if ngram_counts[ngram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    return {
        "n_words": len(doc_words),
        "word_chars": sum(map(len, doc_words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(doc_words) < 20
        or 100 * n_repeat_words > 30 * len(doc_words),
    }


def test_metrics_match_reference(spark):
    rng = random.Random(5)
    lines = [
        "",
        " ",
        "a\r",
        "a",
        "a ",
        "<b> #1 & 2%",
        *(random_text(rng, n) for n in (4, 9, 15, 30)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(100)]
    repeated_text = random_text(rng, 15)
    texts += [
        *EDGE_CASE_TEXTS,
        random_text(rng, 120_000),
        f"{repeated_text} {random_text(rng, 70)} {repeated_text}",
    ]
    actual = collect_by_id(LineRules().judge(with_edge_cases(documents(spark, texts))))
    for text, row in zip(texts, actual.values(), strict=True):
        assert row.items() >= reference_metrics(text).items() and not (
            row["kept"] and row["base_failed"]
        )
    assert row["n_repeat_words"] == 30 and row["kept"]


def test_removes_boilerplate_per_host_and_drops_documents_left_too_short(spark):
    rng = random.Random(6)
    bodies = [random_text(rng, 25) for _ in range(10)]
    texts = [f"{body}\n\nPage {n} of  OUR site" for n, body in enumerate(bodies[:3])]
    texts += [
        f"page 7 of our site\n{random_text(rng, 19)}",
        f"{bodies[4]}\nPage 1 of our site",
    ]
    texts += [bodies[5]] * 5 + [f"twice\n{body}\ntwice" for body in bodies[6:9]]
    docs = with_edge_cases(documents(spark, texts, [None] * 4 + ["other"] * 9))

    cleaned_df = LineRules(max_documents=3).apply(docs)
    actual = collect_by_id(cleaned_df)
    assert cleaned_df.dtypes == docs.dtypes and list(actual) == [0, 1, 2, *range(4, 13)]
    assert column(actual, "text") == [f"{body}\n" for body in bodies[:3]] + texts[4:]
    assert column(actual, "n_chars") == list(map(len, column(actual, "text")))


def test_boilerplate_line_must_also_exceed_max_host_share(spark):
    rng = random.Random(7)
    texts = [
        f"{random_text(rng, 30)}\n{'rare' if n < 5 else 'common'}" for n in range(20)
    ]
    actual = collect_by_id(
        LineRules(max_documents=2, max_host_share=0.25).judge(documents(spark, texts))
    )
    assert column(actual, "removed_lines") == [[]] * 5 + [[1]] * 15

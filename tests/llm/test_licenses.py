"""Test the containment join against a brute-force comparison of all block-template pairs."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    normalized_words,
    random_text,
    windows,
)
from twofold.llm.licenses import PHRASES, TEMPLATES, LicenseScanner


def split_blocks(text):
    blocks = [[]]
    for line in (text or "").split("\n"):
        blocks[-1] += normalized_words(line)
        if not normalized_words(line) or re.search(r"[.!?]\r?$", line):
            blocks.append([])
    return blocks


def reference_template_matches(text, threshold):
    start = 0
    for block in split_blocks(text):
        block_bigrams = set(windows(block, 2))
        for template_id, (label, template) in enumerate(TEMPLATES):
            template_bigrams = set(windows(normalized_words(template), 2))
            if (
                containment := len(template_bigrams & block_bigrams)
                / len(template_bigrams)
            ) >= threshold:
                yield start, start + len(block), template_id, label, containment
        start += len(block)


def reference_phrase_matches(text):
    return sorted(
        (start, label)
        for label, phrase in PHRASES
        for start, ngram in enumerate(
            windows(normalized_words(text), len(phrase.split()))
        )
        if " ".join(ngram) == phrase
    )


@pytest.mark.parametrize("threshold", [0.8, 0.4])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(11)

    def generate_noisy_notice():
        notice = rng.choice(TEMPLATES)[1].split()
        pos = rng.randrange(len(notice))
        notice[pos : pos + rng.randrange(3)] = random_text(
            rng, rng.randrange(2)
        ).split()
        return "".join(
            word + rng.choice([" "] * 9 + ["\n", "\r\n", "\n\n"]) for word in notice
        )

    texts = [
        generate_noisy_notice() + random_text(rng, 9) + ".\n" + generate_noisy_notice()
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "the mit",
        "license",
        f"{random_text(rng, 90_000)} MIT--License",
    ]
    actual = collect_by_id(
        LicenseScanner(threshold=threshold).scan(
            with_edge_cases(documents(spark, texts))
        )
    )
    for text, row in zip(texts, actual.values(), strict=True):
        assert row["n_words"] == len(normalized_words(text))
        assert [
            tuple(occurrence.values()) for occurrence in row["places"]
        ] == reference_phrase_matches(text)
        assert [tuple(m.values()) for m in row["matches"]] == list(
            reference_template_matches(text, threshold)
        )


def test_distinguishes_related_licenses(spark):
    notices = {
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
        "Shared as CC BY 4.0": {"cc-by"},
        "under the terms of the\nGNU General Public License": {"gpl"},
        "All the rights were reserved for a license plate.": set(),
    }
    actual = collect_by_id(LicenseScanner().scan(documents(spark, list(notices))))
    labels = [{match["label"] for match in row["matches"]} for row in actual.values()]
    assert labels == list(notices.values())


def test_rejects_template_without_tokens(spark):
    with pytest.raises(ValueError, match="needs a token"):
        LicenseScanner(templates=[("short", "word")]).scan(documents(spark, ["a"]))

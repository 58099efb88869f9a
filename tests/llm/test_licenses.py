import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
)
from trackloom.llm import licenses
from trackloom.llm.license_texts import NOTICES, Template
from trackloom.llm.licenses import license_spans
from trackloom.llm.queries import scan_licenses
from trackloom.llm.tables import load

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_base_phrase_summary(doc_id, text) -> tuple:
    words = split_words(text)
    matches = {
        start: label
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc_id,
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_edited_notice_yields_one_span_across_diagonals(spark):
    notice = split_words(NOTICES[0].text)
    edited = [
        *notice[:10],
        "truly",
        "any",
        *notice[10:20],
        *notice[21:35],
        "other",
        *notice[36:],
    ]
    shuffled = [
        word
        for start in range(len(notice) - 4, -1, -4)
        for word in notice[start : start + 4]
    ]
    rows = [
        (1, f"{generate_text(1, 50_000)} {' '.join(edited)}"),
        (2, " ".join(shuffled)),
        (3, " ".join(notice[:12])),
    ]
    (span,) = license_spans(make_documents_df(spark, rows + EDGE_CASE_ROWS)).collect()
    assert (span.doc_id, span.label, span.first_word, span.last_word) == (
        1,
        "mit",
        50_000,
        49_999 + len(edited),
    )
    assert span.words == " ".join(edited) and 0.9 < span.score < 1


def test_long_gap_between_hits_is_scored_on_document_text(spark):
    notice = split_words(NOTICES[0].text)
    # Inject a synthetic typo into every third word so that no trigram in this range matches.
    typo_positions = range(4, len(notice) - 4, 3)
    text = " ".join(
        word + "x" * (position in typo_positions)
        for position, word in enumerate(notice)
    )
    (span,) = license_spans(make_documents_df(spark, [(1, text)])).collect()
    assert (span.label, span.words) == ("mit", text)
    assert span.score == pytest.approx(1 - len(typo_positions) / len(text))


def test_span_includes_full_gap_between_outermost_diagonals(spark):
    words = [f"template{position}" for position in range(20)]
    # Synthetic text with hits on diagonals 0, -10 and 10. The last two hits are 21 words apart.
    text = " ".join([*words[:6], *words[16:19], *["x"] * 18, *words[17:]])
    (span,) = license_spans(
        make_documents_df(spark, [(1, text)]),
        [Template("made-up", " ".join(words), 0.5)],
    ).collect()
    assert (span.words, span.votes) == (text, 6)


def test_finds_adjacent_notices_and_notices_in_repetitive_text(spark):
    notice = split_words(NOTICES[0].text)
    filler = ["of", "this", "software"] * 5_000
    rows = [
        (1, " ".join(filler + notice + filler)),
        (2, " ".join(notice * 3)),
        (3, " ".join(filler)),
    ]
    embedded_span, *adjacent_spans = (
        license_spans(make_documents_df(spark, rows))
        .orderBy("doc_id", "first_word")
        .collect()
    )
    assert (embedded_span.doc_id, embedded_span.label) == (1, "mit") and " ".join(
        notice
    ) in embedded_span.words
    expected = [(2, i * len(notice), 1) for i in range(3)]
    assert [
        (span.doc_id, span.first_word, span.score) for span in adjacent_spans
    ] == expected


def test_rejects_template_with_too_few_words(spark):
    with pytest.raises(ValueError, match="3 words"):
        license_spans(make_documents_df(spark, []), [Template("short", "two words")])


@pytest.mark.parametrize("per_pass", [licenses.BROADCAST_CHARACTERS, 900])
def test_base_phrases_require_exact_word_match(spark, tmp_path, monkeypatch, per_pass):
    monkeypatch.setattr(licenses, "BROADCAST_CHARACTERS", per_pass)
    texts = [
        "CC BY-NC cc_by_nc cc by cc by nc",
        "UNDER\tTHE\nMIT...LICENSE; Apache License, Version 2.0",
        "under the new mit license, under the mit licenses, apache license version 20",
        "under the MİT license, écc by nc, cc\N{NO-BREAK SPACE}by nc",
        "under the mit the mit license",
        "\x00a\x7fb\x80c 😀 \U0010ffff@Z[`z{/0:9 cc by nc😀 cc by nc",
        "GNU General Public License, version 3",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "by nc cc"),
        (None, texts[1]),
        *EDGE_CASE_ROWS,
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = scan_licenses(spark, str(tmp_path)).collect()
    assert to_multiset(row[:6] for row in report) == to_multiset(
        reference_base_phrase_summary(*row) for row in rows
    )
    assert {(row.labels, row.score) for row in report} == {
        ("", 0),
        ("cc-by-nc", 1),
        ("apache-2,mit", 1),
        ("gpl-3", 1),
    }


def test_report_matches_reference_on_test_data(spark, data_dir):
    expected = [
        reference_base_phrase_summary(doc.doc_id, doc.text)
        for doc in load(spark, data_dir, "documents").collect()
    ]
    assert to_multiset(
        row[:6] for row in scan_licenses(spark, data_dir).collect()
    ) == to_multiset(expected)

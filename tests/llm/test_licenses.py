"""Test that license detection tolerates edits, distinguishes similar licenses and reports exact offsets."""

import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_corpus_df,
    read_archive_documents,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal, collect_rows, get_sample_archive
from wardlake.llm import queries
from wardlake.llm.arrays import mix64
from wardlake.llm.license_templates import TEMPLATES, LicenseTemplate
from wardlake.llm.licenses import align_in_band, scan_licenses, winnow

WORD_LIST_STRATEGY = st.lists(st.integers(1, 4), min_size=1, max_size=14)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(WORD_LIST_STRATEGY, WORD_LIST_STRATEGY)
def test_wide_band_alignment_matches_full_smith_waterman(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        diagonal_score = scores[i, j] + (2 if template[i] == text[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    (alignment,) = align_in_band(
        np.array(template),
        np.array(text),
        np.array([-15]),
        np.array([[0, len(text)]]),
        31,
    )
    assert alignment.score == scores.max()


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 9), min_size=6, max_size=60))
def test_winnow_selects_fingerprint_in_every_window(words):
    _, positions = winnow(mix64(np.array(words, np.uint64)), 3, 4)
    assert all(
        current - previous <= 4
        for previous, current in pairwise([-1, *positions, len(words) - 2])
    )


def test_each_template_matches_only_itself(spark):
    texts = [
        f"{generate_text(index, index)}\n{template.text}\n{generate_text(0, 9)}"
        for index, template in enumerate(TEMPLATES)
    ]
    matches = sorted(
        collect_rows(scan_licenses(create_corpus_df(spark, enumerate(texts))))
    )
    assert [(row[1], row[2], row[5]) for row in matches] == [
        (template.license, template.form, 1.0) for template in TEMPLATES
    ]
    assert all(
        words_of(texts[row[0]][row[3] : row[4]]) == words_of(TEMPLATES[row[0]].text)
        for row in matches
    )


def test_edits_reduce_coverage_and_near_misses_do_not_match(spark):
    words = words_of(
        next(
            template.text
            for template in TEMPLATES
            if (template.license, template.form) == ("MIT", "text")
        )
    )
    edited_text = "\n * ".join(
        [*words[:20], "kindly", "and", "freely", *words[20:40], *words[46:]]
    ).upper()
    texts = [
        edited_text,
        " ".join(words[:30]),
        "Released under the Example License.",
        "All rights",
        "reserved words",
    ]
    ((doc_id, license_id, _, start, end, *match_ratios),) = collect_rows(
        scan_licenses(create_corpus_df(spark, enumerate(texts)).coalesce(1))
    )
    assert (doc_id, license_id, start, end) == (0, "MIT", 0, len(edited_text))
    assert match_ratios == pytest.approx(
        [(len(words) - 6) / len(words), (len(words) - 6) / (len(words) - 3)]
    )


def test_full_license_matches_to_end_and_truncated_license_matches_as_opening(spark):
    endings = {
        "MIT": "DEALINGS IN THE SOFTWARE",
        "ISC": "PERFORMANCE OF THIS SOFTWARE",
        "BSD-2-Clause": "SUCH DAMAGE",
        "BSD-3-Clause": "SUCH DAMAGE",
        "Unlicense": "unlicense.org",
        "Apache-2.0": "limitations under the License",
        "CC-BY-4.0": "jurisdiction or authority",
    }
    license_texts = {
        template.license: " ".join(template.text.split())
        for template in TEMPLATES
        if template.form == "text"
    }
    texts = [license_texts[license_id] for license_id in endings]
    # Both modified license texts are synthetic test data.
    texts.append(
        license_texts["MIT"].partition("THE SOFTWARE IS")[0]
        + "We guarantee everything."
    )
    texts.append(
        license_texts["CC-BY-4.0"].replace(
            "Attribution 4.0", "Attribution-NonCommercial 4.0"
        )
    )
    matches = sorted(
        collect_rows(scan_licenses(create_corpus_df(spark, enumerate(texts))))
    )
    assert [row[1:3] for row in matches] == [
        *((license_id, "text") for license_id in endings),
        ("MIT", "opening"),
    ]
    assert all(
        text[: row[4]].endswith(ending)
        for text, row, ending in zip(texts, matches, endings.values())
    )


def test_detects_known_spdx_tags_and_ignores_unknown_tags(spark):
    license_ids = [
        "GPL-2.0-or-later",
        "LGPL-2.1",
        "CC-BY-NC-SA-4.0",
        "BSD-2-Clause",
        "EPL-2.0",
        "Zlib",
    ]
    docs = create_corpus_df(
        spark,
        enumerate(
            f"// SPDX-License-Identifier: {license_id}\nint main() {{}}"
            for license_id in license_ids
        ),
    )
    assert_rows_equal(
        scan_licenses(docs).select("doc_id", "license"), enumerate(license_ids[:4])
    )


def test_reports_every_occurrence_in_every_row(spark):
    rows = [
        (1, "𝒸İ " + "All rights reserved. " * 2000),
        *[(None, "all rights reserved")] * 2,
        *make_edge_case_rows(),
    ]
    expected = [
        *((1, 3 + 21 * index, 22 + 21 * index) for index in range(2000)),
        *[(None, 0, 19)] * 2,
    ]
    assert_rows_equal(
        scan_licenses(create_corpus_df(spark, rows)).select("doc_id", "start", "end"),
        expected,
    )
    assert (
        scan_licenses(create_corpus_df(spark, [])).isEmpty()
        and scan_licenses(create_corpus_df(spark, [(1, None)])).isEmpty()
    )
    with pytest.raises(ValueError, match="three words"):
        scan_licenses(
            create_corpus_df(spark, []), [LicenseTemplate("X", "notice", "too short")]
        )


def test_finds_license_notices_in_sample_archive(spark):
    notices = {
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License": "MIT",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
    }
    archive_dir = get_sample_archive("sf0.01")
    matches = (
        (doc_id, match)
        for doc_id, text in read_archive_documents(archive_dir)
        for match in re.finditer("|".join(notices), text)
    )
    expected = [(doc_id, notices[match[0]], *match.span()) for doc_id, match in matches]
    assert_rows_equal(
        queries.license_matches(spark, archive_dir).select(
            "doc_id", "license", "start", "end"
        ),
        expected,
    )

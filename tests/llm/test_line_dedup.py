import random
import re

from forecourt.llm.line_dedup import dedup_lines, build_keep_bitmaps
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    sort_rows,
    documents,
    get_executed_plan,
    with_clashing_columns,
)

FOOTER = "Subscribe to our newsletter"


def test_keeps_all_occurrences_of_line_in_first_document_only(spark):
    rows = [
        (7, f"own line of seven\n{FOOTER}"),
        (3, f"{FOOTER}\nmiddle\n{FOOTER}"),
        (9, f"{FOOTER}\n{FOOTER}"),
    ]
    assert sort_rows(dedup_lines(documents(spark, rows), with_counts=True)) == [
        (3, f"{FOOTER}\nmiddle\n{FOOTER}", 3, 0),
        (7, "own line of seven", 2, 1),
        (9, "", 2, 2),
    ]


def test_dedup_keys_fold_case_and_trim_ascii_only_and_require_ten_code_points(spark):
    originals = ["ten chars!", "nine char", "😀" * 9, "😀" * 10, "École Normale"]
    duplicates = [" \t\x0b\x0cTEN Chars!\r", "😀" * 10, "ÉCOLE NORMALE"]
    retained = [
        "nine char ",
        "😀" * 9,
        "école normale",
        "\xa0ten chars!",
        "ten  chars!",
    ]
    result_df = dedup_lines(
        documents(
            spark, [(1, "\n".join(originals)), (2, "\n".join(duplicates + retained))]
        )
    )
    assert sort_rows(result_df) == [(1, "\n".join(originals)), (2, "\n".join(retained))]


def test_builds_run_length_encoded_bitmaps_for_changed_documents_only(spark):
    text = "\n".join(["a", "b", FOOTER, FOOTER, FOOTER, "c", FOOTER])
    bitmaps_df = build_keep_bitmaps(documents(spark, [(1, FOOTER), (2, text)]))
    assert sort_rows(bitmaps_df.select("doc_id", "keep_edges")) == [(2, [2, 5, 6, 7])]


def test_matches_brute_force_with_skewed_lines(spark, nothing_is_small):
    rng = random.Random(1)
    pool = (
        [FOOTER] * 150
        + [f"shared line {index}" for index in range(300)]
        + ["", "short"]
    )
    doc_lines = {
        doc_id: rng.choices(pool, k=rng.randint(1, 9))
        for doc_id in rng.sample(range(-500, 500), 300)
    }
    first_doc_by_line = {
        line: doc_id
        for doc_id in sorted(doc_lines, reverse=True)
        for line in doc_lines[doc_id]
    }
    expected = [
        (
            doc_id,
            "\n".join(
                line
                for line in lines
                if len(line) < 10 or first_doc_by_line[line] == doc_id
            ),
        )
        for doc_id, lines in doc_lines.items()
    ]
    docs_df = documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in doc_lines.items()]
    )
    assert sort_rows(dedup_lines(docs_df)) == sort_rows(expected)


def test_handles_nulls_empty_texts_and_duplicate_ids(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "\n"),
        (None, FOOTER),
        (4, FOOTER),
        (4, FOOTER),
        (5, FOOTER),
        (5, f"x\n{FOOTER}"),
    ]
    assert sort_rows(dedup_lines(documents(spark, rows), with_counts=True)) == [
        (1, None, 1, 0),
        (2, "", 1, 0),
        (3, "\n", 2, 0),
        (4, FOOTER, 1, 0),
        (4, FOOTER, 1, 0),
        (5, "", 1, 1),
        (5, "x", 2, 1),
        (None, "", 1, 1),
    ]


def test_removes_alternating_duplicate_lines_from_long_text(spark):
    unique_lines = [f"line number {index}" for index in range(40_000)]
    docs_df = documents(
        spark,
        [(1, FOOTER), (2, "\n".join(f"{line}\n{FOOTER}" for line in unique_lines))],
    )
    assert sort_rows(dedup_lines(docs_df))[1] == (2, "\n".join(unique_lines))


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = with_clashing_columns(documents(spark, [(1, FOOTER), (2, FOOTER)]))
    assert sort_rows(dedup_lines(docs_df)) == [
        (1, FOOTER, *CLASHING_COLUMNS),
        (2, "", *CLASHING_COLUMNS),
    ]
    assert dedup_lines(docs_df.limit(0)).count() == 0


def test_fingerprints_are_range_partitioned_and_windows_add_no_shuffle(spark):
    plan = get_executed_plan(build_keep_bitmaps(documents(spark, [(1, FOOTER)])))
    assert "rangepartitioning(high" in plan and not re.search(
        r"hashpartitioning\(high|Python|Arrow", plan
    )

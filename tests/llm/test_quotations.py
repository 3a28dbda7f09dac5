"""Which message a quotation belongs to."""

from __future__ import annotations

import pytest

from starmart.llm import quotations

SIGNATURE = "Kind regards\nAnn Example"


@pytest.mark.parametrize("block", [1, 1000])
def test_repeated_lines_and_deeper_levels(spark, monkeypatch, block):
    """Signatures do not decide whose message is quoted, and a message with nested quotes only has an ancestor."""
    monkeypatch.setattr(quotations, "BLOCK_TURNS", block)

    def quote(text: str, mark: str = "> ") -> str:
        return "\n".join(mark + line for line in text.split("\n"))

    # Messages made up for this test.
    opening, later = f"Shall we meet?\n{SIGNATURE}", f"Tuesday it is.\n{SIGNATURE}"
    texts = [opening, "Which day?", later, quote(later) + "\nFine.", quote(opening) + "\nYes.", quote("Which day?", ">> ") + "\nAny."]
    rows = [(1, turn, text) for turn, text in enumerate(texts)]
    links = quotations.quotation_links(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    assert {r["turn"]: (r["parent_turn"], r["lines"]) for r in links} == {3: (2, 3), 4: (0, 3), 5: (1, 1)}

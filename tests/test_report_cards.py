"""The report cards of the top groups against Python's own number formats."""

from __future__ import annotations

from quadro.plans import gold_jobs


def shown(column: str, value):
    if column.startswith("total_"):
        return f"{value or 0:,}".replace(",", ".")
    if column == "razao_alunos_turma":
        return f"{float(value or 0):.1f}"
    if column.startswith(("pct_", "media_")):
        return f"{float(value or 0):.2f}".rstrip("0").rstrip(".")
    return "0" if value is None else value


def test_cards_show_the_top_groups(spark, small):
    groups = gold_jobs.top_groups(spark, small)
    expected = [tuple(shown(c, v) for c, v in zip(groups.columns, row, strict=True)) for row in groups.collect()]
    cards = gold_jobs.gold_report_cards(spark, small)
    assert len(expected) == 3
    assert sorted(map(tuple, cards.collect())) == sorted(expected)
    assert len(set(cards.columns)) == len(groups.columns) and cards.columns != groups.columns

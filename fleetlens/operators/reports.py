"""Report documents: one HTML document per server built from any number of sections.

Each section is a DataFrame with a ``server`` column; its rows become table rows (HTML-escaped, striped,
grade cells coloured, NULL cells empty). All sections' rows are unioned with their section number and
folded into one document per server with a single grouped, ordered aggregation, so the whole report
costs one shuffle however many sections it has. Servers without rows in a section get a message row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import shared_dir

# Background colours of graded cells.
GRADE_COLOURS = {
    "ACTION": "#f8d7da",
    "ACTION REQUIRED": "#f8d7da",
    "WATCH": "#fff3cd",
    "OK": "#d4edda",
    "DONE": "#d4edda",
    "NOT DONE": "#f8d7da",
}
EMPTY_SECTION = "No rows to report."


@dataclass
class Section:
    title: str
    rows: DataFrame
    columns: list[str]
    order: list[str] = field(default_factory=list)
    empty_message: str = EMPTY_SECTION
    graded: list[str] = field(default_factory=list)
    #: Per column a condition: the cell has the colour of a problem where it holds, else that of a good value.
    alarms: dict[str, Column] = field(default_factory=dict)


def escape_html(c: Column) -> Column:
    for raw, esc in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(raw), F.lit(esc))
    return c


def cell(c: str, graded: bool = False, alarm: Column | None = None) -> Column:
    text = F.coalesce(escape_html(F.col(c).cast("string")), F.lit(""))
    if alarm is not None:
        colour = F.when(alarm, F.lit(GRADE_COLOURS["ACTION"])).otherwise(F.lit(GRADE_COLOURS["OK"]))
        return F.concat(F.lit('<td style="background:'), colour, F.lit('">'), text, F.lit("</td>"))
    if not graded:
        return F.concat(F.lit("<td>"), text, F.lit("</td>"))
    colour = None
    for grade, rgb in GRADE_COLOURS.items():
        cond = F.col(c).cast("string") == grade
        colour = F.when(cond, F.lit(rgb)) if colour is None else colour.when(cond, F.lit(rgb))
    style = F.when(colour.isNotNull(), F.concat(F.lit(' style="background:'), colour, F.lit('"'))).otherwise(F.lit(""))
    return F.concat(F.lit("<td"), style, F.lit(">"), text, F.lit("</td>"))


def _section_rows(idx: int, section: Section) -> DataFrame:
    order = [F.col(c) for c in section.order] or [F.col(c) for c in section.columns]
    n = F.row_number().over(Window.partitionBy("server").orderBy(*order))
    rows = section.rows.withColumn("_n", n)
    stripe = F.when(F.col("_n") % 2 == 0, F.lit(' class="even"')).otherwise(F.lit(""))
    html = F.concat(F.lit("<tr"), stripe, F.lit(">"), *[cell(c, c in section.graded, section.alarms.get(c)) for c in section.columns], F.lit("</tr>"))
    return rows.select("server", F.lit(idx).alias("_s"), F.col("_n").cast("long").alias("_n"), html.alias("_html"))


def _header(idx: int, section: Section, servers: DataFrame) -> DataFrame:
    head = "".join(f"<th>{c}</th>" for c in section.columns)
    return servers.select(
        "server", F.lit(idx).alias("_s"), F.lit(0).cast("long").alias("_n"),
        F.lit(f"<h3>{section.title}</h3><table><tr>{head}</tr>").alias("_html"),
    )


def html_reports(sections: list[Section], servers: DataFrame, title: str = "Health report") -> DataFrame:
    """One HTML document per server of ``servers`` (columns ``server`` and optional ``version``, ``edition``).

    Each section's rendered rows are checkpointed to the shared checkpoint folder before the fold, which
    runs every section once and keeps the final plan small however many sections there are.
    """
    shared_dir(servers.sparkSession)
    width = {i: len(s.columns) for i, s in enumerate(sections)}
    parts = []
    for i, section in enumerate(sections):
        parts.append(_header(i, section, servers))
        parts.append(_section_rows(i, section).checkpoint())
    body = parts[0]
    for p in parts[1:]:
        body = body.unionByName(p)
    folded = body.groupBy("server", "_s").agg(
        F.count(F.lit(1)).alias("_rows"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_n", "_html"))),
                                                                   lambda x: x["_html"]), "").alias("_frag")
    )
    empty = None
    for i, section in enumerate(sections):
        msg = f'<tr><td colspan="{width[i]}">{section.empty_message}</td></tr>'
        empty = F.when(F.col("_s") == i, F.lit(msg)) if empty is None else empty.when(F.col("_s") == i, F.lit(msg))
    folded = folded.select(
        "server", "_s", F.concat(F.col("_frag"), F.when(F.col("_rows") == 1, empty).otherwise(F.lit("")), F.lit("</table>")).alias("_frag")
    )
    doc = folded.groupBy("server").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_s", "_frag"))), lambda x: x["_frag"]), "").alias("_body")
    )
    meta_cols = [c for c in ("version", "edition") if c in servers.columns]
    info = servers.select("server", *meta_cols)
    meta = F.concat_ws(" ", *[F.coalesce(escape_html(F.col(c)), F.lit("")) for c in meta_cols]) if meta_cols else F.lit("")
    style = "<style>table{border-collapse:collapse}td,th{border:1px solid #999;padding:2px 6px}tr.even{background:#f2f2f2}</style>"
    return info.join(doc, "server", "left").select(
        "server",
        F.concat(
            F.lit(f"<html><head><meta charset=\"utf-8\">{style}</head><body><h2>{title}: "),
            escape_html(F.col("server")),
            F.lit("</h2><p>"),
            meta,
            F.lit("</p>"),
            F.coalesce(F.col("_body"), F.lit("")),
            F.lit("</body></html>"),
        ).alias("document"),
    )


def pivot_slots(trend: DataFrame, key: list[str], n: int = 5) -> DataFrame:
    """Size trend rows (one per object and slot) as one row per object with a label column per slot,
    oldest first; the conditional aggregate stands in for one join per date."""
    labels = [F.max(F.when(F.col("slot") == s, F.col("size_label"))).alias(f"slot_{s}") for s in range(n, 0, -1)]
    return trend.groupBy("server", "rank", *key).agg(*labels)

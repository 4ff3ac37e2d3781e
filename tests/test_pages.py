"""Listing cards from stored pages: odd markup, and a render/extract round trip."""

import datetime
import html as html_escape
import random
import re

import duckdb
from pyspark.sql import functions as F

from listing_lake.schemas import PAGE_SCHEMA, RAW_COLUMNS
from listing_lake.sources import page_parser, pages

ORIGIN = "https://listings.example"
DAY = datetime.date(2025, 8, 10)

# A made-up listing card in the site's layout.
CARD = """<div class="content-item item">
  <div class="ct_title"><a href="/p-1.html">Listing 1</a></div>
  <div class="characteristics">
    <span class="road-width">6m</span><span class="floors">4 lầu</span>
    <span class="bedroom">3 phòng ngủ</span>
  </div>
  <div class="ct_dt"><label>Diện tích:</label> 50 m<sup>2</sup></div>
  <div class="ct_kt"><label>KT:</label> 5x10m</div>
  <div class="ct_direct"><label>Hướng:</label> Đông Nam</div>
  <div class="ct_price"><label>Giá:</label> 5,5 tỷ</div>
  <div class="ct_dis"><a>Đường Láng</a> - <a>Phường Láng Hạ</a> - <a>Quận Đống Đa</a></div>
</div>"""


def extract(spark, *html):
    df = spark.createDataFrame([(i + 1, f"page-{i}", h, DAY) for i, h in enumerate(html)],
                               PAGE_SCHEMA)
    return pages.card_records(pages.extract_cards(df), ORIGIN).orderBy("page_id", "card_pos")


def test_one_card(spark):
    row = extract(spark, f"<html><body>{CARD}</body></html>").collect()[0]
    assert [row[c] for c in RAW_COLUMNS] == [
        "Listing 1", "https://listings.example/p-1.html", "5,5 tỷ", "50 m2", "5x10m", "Đông Nam",
        "Đường Láng, Phường Láng Hạ, Quận Đống Đa", "4 lầu", "3 phòng ngủ", "6m", "2025-08-10"]


def test_odd_markup():
    page = (
        '<script>var s = "<div class=\\"content-item item\\">"; if (a < b) { x = "</p>"; }</script>'
        '<!-- <div class="content-item item">commented</div> -->'
        '<div class="item extra content-item"><div class="ct_title"><a>No link</a></div>'
        '<div class="ct_price">Giá: 1 tỷ</div><div class="ct_price">Giá: 2 tỷ</div></div>'
        '<div class="content-item">only one class</div><span class="content-item item">span</span>'
        '<div class="content-item item"><div class="ct_title"><a href="">Empty</a></div>'
        '<span class="floors">9 lầu</span><div class="characteristics"></div></div>'
        '<div class="content-item item"><div class="ct_title"><a href="/x?ref=a&amp;b=1">'
        'Nhà <b>đẹp</b> &amp; rẻ</a></div><p>unclosed <div class="ct_dis"><a>A</a><a></a>'
        '<a>C</a></div></div>'
        '<div class="content-item item"><div class="ct_dt">Diện tích: 4')
    cards = page_parser.cards(page)
    assert [c["classes"] for c in cards] == [
        "item extra content-item", "content-item item", "content-item item", "content-item item"]
    assert [(c["title"], c["href"]) for c in cards[:3]] == [
        ("No link", None), ("Empty", ""), ("Nhàđẹp& rẻ", "/x?ref=a&b=1")]
    assert cards[0]["price_text"] == "Giá: 1 tỷ"
    assert cards[1]["floors"] == ""
    assert cards[2]["location"] == "A, , C"
    assert cards[3]["area_text"] == "Diện tích: 4"


def test_labels_and_whitespace(spark):
    card = ('<div class="content-item item"><div class="ct_price"> Giá:  7 tỷ Giá:</div>'
            '<div class="ct_direct">Hướng: KT: Nam</div></div>')
    row = extract(spark, card).collect()[0]
    assert (row.price, row.direction, row.url) == ("7 tỷ", "KT: Nam", "")


def test_pages_without_cards_and_truncated(spark, data_root):
    df = spark.read.schema(PAGE_SCHEMA).parquet(f"{data_root}/odd/listing_pages.parquet")
    stats = pages.page_stats(df).collect()
    assert len(stats) == df.count()
    assert sum(s.cards for s in stats) == pages.extract_cards(df).count()
    assert any(s.cards == 0 for s in stats)


def render(row):
    """A results-page card for one raw record; missing values leave elements out."""
    esc = html_escape.escape
    parts = ['<div class="content-item item">']
    if row["url"]:
        parts.append(f'<div class="ct_title"><a href="{esc(row["url"][len(ORIGIN):])}">'
                     f'{esc(row["title"])}</a></div>')
    else:
        parts.append(f'<div class="ct_title"><a>{esc(row["title"])}</a></div>')
    spans = "".join(f'<span class="{cls}">{esc(row[col])}</span>'
                    for cls, col in (("road-width", "road_width"), ("floors", "floors"),
                                     ("bedroom", "rooms")) if row[col])
    parts.append(f'<div class="characteristics">{spans}</div>')
    for cls, label, col in (("ct_dt", "Diện tích:", "area"), ("ct_kt", "KT:", "dimensions"),
                            ("ct_direct", "Hướng:", "direction"), ("ct_price", "Giá:", "price")):
        if row[col]:
            parts.append(f'<div class="{cls}"><label>{label}</label> {esc(row[col])}</div>')
    anchors = " - ".join(f"<a>{esc(p)}</a>" for p in row["location"].split(", ")) \
        if row["location"] else ""
    parts.append(f'<div class="ct_dis">{anchors}</div></div>')
    return "".join(parts)


def test_round_trip(spark):
    # made-up listings, with odd values: empty fields, entities, no link
    rows = []
    for k in range(60):
        rows.append(dict(
            title=f"Nhà {k} & <đẹp>", url="" if k % 7 == 0 else f"{ORIGIN}/p-{k}.html?ref={k % 3}",
            price=["5,5 tỷ", "120 triệu / m2", "Thỏa thuận", ""][k % 4],
            area=["50 m2", "KXĐ", "45.5 m2"][k % 3], dimensions="" if k % 5 == 0 else "5x10m",
            direction=["", "Đông Nam", "Tây"][k % 3],
            location="" if k % 6 == 0 else f"Đường R{k}, Phường W{k % 4}, Quận D{k % 3}",
            floors="" if k % 4 == 0 else f"{k % 9} lầu", rooms="" if k % 3 == 0 else "3PN",
            road_width="" if k % 2 else "6m", date="2025-08-10"))
    pages_html = ["<html><body>" + "".join(render(r) for r in rows[i:i + 20]) + "</body></html>"
                  for i in range(0, len(rows), 20)]
    got = [tuple(r[c] for c in RAW_COLUMNS) for r in extract(spark, *pages_html).collect()]
    assert got == [tuple(r[c] for c in RAW_COLUMNS) for r in rows]


def test_extraction_deals_pages_out_once(spark):
    df = spark.createDataFrame([(1, "p", CARD, DAY)], PAGE_SCHEMA)
    plan = pages.card_records(pages.extract_cards(df))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(page_id") == 1
    assert plan.count("Exchange") == 1


def test_plain_less_than_and_unknown_sections(spark):
    # made-up cards
    title = '<div class="content-item item"><div class="ct_title"><a href="/a">Nhà < 5 tỷ đẹp</a></div></div>'
    got = extract(spark, f"<html><body>{title}<![foo bar]>{title}</body></html>").collect()
    assert [r.title for r in got] == ["Nhà < 5 tỷ đẹp"] * 2


def test_text_columns_never_null(spark):
    df = extract(spark, '<div class="content-item item"></div>')
    row = df.select([F.col(c).isNull().alias(c) for c in RAW_COLUMNS]).collect()[0]
    assert not any(row)


def _text_of(fragment):
    fragment = re.sub(r"<script.*?</script>|<style.*?</style>|<!--.*?-->", "", fragment, flags=re.S)
    parts = [html_escape.unescape(p).strip() for p in re.split(r"<[^>]*>", fragment)]
    return "".join(p for p in parts if p)


def _first_block(segment, cls):
    return re.search(r'<(\w+)\s[^>]*class\s*=\s*"(?:[^"]*\s)?' + re.escape(cls)
                     + r'(?:\s[^"]*)?"[^>]*>(.*?)</\1>', segment, re.S)


def brute_force_cards(page):
    """Cards of a complete, well-nested page by regular expressions alone."""
    body = re.sub(r"<script.*?</script>|<!--.*?-->", "", page, flags=re.S)
    starts = [m for m in re.finditer(r'<div\s[^>]*class\s*=\s*"([^"]*)"[^>]*>', body)
              if {"content-item", "item"} <= set(m.group(1).split())]
    out = []
    for i, start in enumerate(starts):
        segment = body[start.end(): starts[i + 1].start() if i + 1 < len(starts) else len(body)]
        title = _first_block(segment, "ct_title")
        anchor = re.search(r"<a(\s[^>]*)?>(.*?)</a>", title.group(2), re.S) if title else None
        href = None
        if anchor:
            found = re.search(r'href\s*=\s*"([^"]*)"', anchor.group(1) or "")
            href = html_escape.unescape(found.group(1)) if found else None
        address = _first_block(segment, "ct_dis")
        anchors = re.findall(r"<a[^>]*>(.*?)</a>", address.group(2), re.S) if address else []
        fields = {cls: _first_block(segment, cls) for cls in ("ct_price", "ct_dt")}
        out.append({"title": _text_of(anchor.group(2)) if anchor else "", "href": href,
                    "price_text": _text_of(fields["ct_price"].group(2)) if fields["ct_price"] else "",
                    "area_text": _text_of(fields["ct_dt"].group(2)) if fields["ct_dt"] else "",
                    "location": ", ".join(_text_of(a) for a in anchors)})
    return out


def test_parser_agrees_with_brute_force_on_stored_pages(data_root):
    con = duckdb.connect()
    stored = con.execute(
        f"SELECT html FROM '{data_root}/odd/listing_pages.parquet'").fetchall()
    complete = [h for (h,) in stored if "</html>" in h]
    assert complete
    for page in complete:
        ours = [{k: c[k] for k in ("title", "href", "price_text", "area_text", "location")}
                for c in page_parser.cards(page)]
        assert ours == brute_force_cards(page)


def test_cards_match_duckdb(spark, data_root):
    from tests.oracle import assert_same, duckdb_over
    folder = f"{data_root}/odd"
    stored = spark.read.schema(PAGE_SCHEMA).parquet(f"{folder}/listing_pages.parquet")
    found = pages.extract_cards(stored).select("page_id", "card_pos", "classes")
    assert_same(found, duckdb_over(folder), pages.HTML_CARDS_SQL)


def test_other_layout_on_generic_pages(spark, data_root):
    from listing_lake.sources.page_parser import CardLayout, Match
    layout = CardLayout(card=Match("body"), title=Match("article"), title_link=Match("h1"),
                        price=Match("div", ("ad",)), address=Match("nav"),
                        address_link=Match("a"))
    stored = duckdb.connect().execute(
        f"SELECT page_id, html FROM '{data_root}/sf0.001/pages.parquet' ORDER BY page_id").fetchall()
    df = spark.createDataFrame([(pid, "", h, DAY) for pid, h in stored], PAGE_SCHEMA)
    got = {r.page_id: r for r in pages.extract_cards(df, layout).collect()}
    for page_id, page in stored:
        body = re.sub(r"<script.*?</script>|<style.*?</style>|<!--.*?-->", "", page, flags=re.S)
        if "<body" not in body:
            assert page_id not in got
            continue
        row = got[page_id]
        h1 = re.search(r"<article>\s*<h1>(.*?)</h1>", body, re.S)
        assert row.title == (_text_of(h1.group(1)) if h1 else "")
        assert row.href is None
        nav = re.search(r"<nav>(.*?)</nav>", body, re.S)
        links = re.findall(r"<a[^>]*>(.*?)</a>", nav.group(1), re.S) if nav else []
        assert row.location == ", ".join(_text_of(a) for a in links)
        ad = re.search(r'<div class="ad">(.*?)</div>', body, re.S)
        assert row.price_text == (_text_of(ad.group(1)) if ad else "")


def test_audit_matches_brute_force(spark, data_root):
    stored = duckdb.connect().execute(
        f"SELECT page_id, url, html, crawl_date FROM '{data_root}/odd/listing_pages.parquet'"
    ).fetchall()
    df = spark.createDataFrame(stored, PAGE_SCHEMA)
    audit = {r.page_id: r for r in pages.page_stats(df).collect()}
    assert set(audit) == {page_id for page_id, *_ in stored}
    for page_id, url, page, day in stored:
        row = audit[page_id]
        assert (row.url, row.crawl_date, row.html_chars) == (url, day, len(page))
        if "</html>" in page:
            found = brute_force_cards(page)
            assert row.cards == len(found)
            assert row.empty_url_cards == sum(1 for c in found if c["href"] is None)


def test_no_break_spaces_are_stripped(spark):
    card = ('<div class="content-item item"><div class="ct_price"> Giá: 5 tỷ </div>'
            '<div class="ct_kt">KT:  5x10m </div></div>')
    row = extract(spark, card).collect()[0]
    assert (row.price, row.dimensions) == ("5 tỷ", "5x10m")


def test_pages_are_parsed_in_as_many_tasks_as_asked_for(spark, data_root):
    few = spark.read.parquet(f"{data_root}/sf0.001/listing_pages.parquet")
    assert pages.extract_cards(few).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def tree(element):
    return [element.tag, element.attrs, element.classes, [c if isinstance(c, str) else tree(c) for c in element.children]]


def fed(html):
    """The page's tree with all markup left to the general parser."""
    builder = page_parser._TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def test_plain_markup_is_read_as_the_general_parser_does(spark, data_root):
    stored = [r.html for r in spark.read.schema(PAGE_SCHEMA).parquet(f"{data_root}/odd/listing_pages.parquet").where("html is not null").collect()]
    # made-up markup, broken in many ways
    bits = ["<", ">", '"', "&lt", "&amp;", "/", "<!--", "-->", "--", "<script>", "</script>", "<style>", "</style", "<br/>", "<a b>", "<a b=c>", "</p>", "</p >",
            "<p b=\"&amp;x\" B='2'>", " ", "x", "<!", "<?", "<P class='a b'/>", "<![x]>", "<!doctype html>", "<!-->", "é", '<a c="1"d="2">']
    rng = random.Random(4)
    for html in stored + ["".join(rng.choices(bits, k=rng.randint(1, 12))) for _ in range(5000)]:
        root = page_parser.parse(html)
        assert tree(root) == tree(fed(html))
        assert list(page_parser.text_lengths(root).items()) == [(e, len(page_parser.text(e))) for e in page_parser.descendants(root)]


def test_stored_pages_are_plain_to_their_end(spark, data_root):
    whole = [r.html for r in spark.read.schema(PAGE_SCHEMA).parquet(f"{data_root}/sf0.001/listing_pages.parquet").collect() if "</html>" in r.html]
    assert whole and all(not html[page_parser._TreeBuilder().read_plain_markup(html):].strip() for html in whole)

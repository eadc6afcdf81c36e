from collections import Counter

from pyspark.sql import functions as F

from tagloom.llm import line_dedup


WHITE = " \t\r\x0b\x0c"


def brute_force(rows, ratio, min_pages):
    pages, counts = Counter(), Counter()
    for site, text in {r for r in rows if r[1] is not None}:
        pages[site] += 1
        counts.update({(site, x.strip(WHITE)) for x in text.split("\n") if x.strip(WHITE)})
    out = []
    for site, text in rows:
        if site is not None and text is not None:
            text = "\n".join(x for x in text.split("\n") if not x.strip(WHITE) or not (
                counts[site, x.strip(WHITE)] >= min_pages and counts[site, x.strip(WHITE)] > ratio * pages[site]))
        out.append((site, text))
    return sorted(out, key=repr)


def test_matches_brute_force(spark):
    rows = [("a", f"Menu\n text of page {i}, which is long\n\nFooter " + ("x" if i % 3 else "")) for i in range(30)]
    rows += [("b", "Menu\nsomething else\r"), ("b", ""), ("b", None), (None, "Menu\nmore"), ("a", "Menu"), ("a", "Menu"), ("a", "Menu\t\r\n\rMenu\n\t\r\nnew")]
    rows += [("a", "Menu\nMenu\n" + "long " * 5000)]
    # Clashing names: the operator uses these itself.
    df = spark.createDataFrame(rows, "site string, text string").withColumn("line", F.lit(1)).withColumn("page", F.lit("p"))
    found = line_dedup.drop_boilerplate(df, "site", "text", ratio=0.2, min_pages=3)
    assert found.columns == df.columns
    assert sorted(((r.site, r.text) for r in found.collect()), key=repr) == brute_force(rows, 0.2, 3)
    assert line_dedup.drop_boilerplate(df.limit(0), "site", "text").count() == 0


def test_short_pages_lose_their_frame_and_copies_stay(spark):
    frame = "A menu that is much longer than the page\n"
    rows = [("a", f"{frame}page {i}") for i in range(20)] + [("a", "One page\nin many copies")] * 20
    df = spark.createDataFrame(rows, "site string, text string")
    found = Counter(r.text for r in line_dedup.drop_boilerplate(df, "site", "text").collect())
    assert found == Counter([f"page {i}" for i in range(20)] + ["One page\nin many copies"] * 20)


def test_html_lines_and_hosts(spark):
    html = '<html><title>A &amp; B</title><script>var t="</p>";</script><p>One <b>two</b><br>three<!-- <p>no --></p>'
    df = spark.createDataFrame([(html, "HTTPS://u@Www.Site.example:80/x"), (None, "no url")], "html string, url string")
    got = df.select(line_dedup.html_lines(F.col("html")), line_dedup.url_host(F.col("url"))).collect()
    assert tuple(got[0]) == ("A & B\nOne two\nthree", "www.site.example")
    assert tuple(got[1]) == (None, None)

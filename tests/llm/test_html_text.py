"""Main text of made-up pages with more than one layout, odd markup and misleading names."""

from flowmart.llm import html_text

NOTICE = "<div class=top>Welcome to this site.</div>"


def texts(spark, pages: list[str]) -> list[list[str]]:
    """The blocks of text of pages of one host."""
    rows = spark.createDataFrame([(i, f"http://site.org/{i}", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.text.split("\n\n") for r in html_text.extract_text(rows.coalesce(1)).orderBy("id").collect()]


def test_parts_of_the_text_stay_together(spark):
    page = "<article><h1>Title {0}</h1><div class=lead>Lead {0}</div><div class=body>" + "Body {0} " * 9 + "</div></article>"
    table = "<div class=page>" + NOTICE + "<h1>Title {0}</h1><p>First {0}</p><table><tr><td>" + "Cell {0} " * 30 + "</table><p>Last {0}</p></div>"
    for i, blocks in enumerate(texts(spark, [f"<body>{NOTICE}{page.format(n)}</body>" for n in "abc"])):
        assert blocks == [f"Title {'abc'[i]}", f"Lead {'abc'[i]}", " ".join([f"Body {'abc'[i]}"] * 9)]
    for i, blocks in enumerate(texts(spark, [table.format(n) for n in "abc"])):
        assert blocks == [f"Title {'abc'[i]}", f"First {'abc'[i]}", " ".join([f"Cell {'abc'[i]}"] * 30), f"Last {'abc'[i]}"]


def test_names_of_asides_on_the_whole_text(spark):
    text = "<h1>Title {0}</h1><p>Text of {0}.</p><div class=sidebar><p>More</p></div>"
    comments = "<section class=comments>" + "<p>I like {0}!</p>" * 5 + "</section>"
    for page in (f"<body class='no-sidebar'>{text}</body>", f"<body><article class='post has-sidebar'>{text}</article>{comments}</body>",
                 f"<body><form action=/><div>{text}</div>{comments}</form></body>", f"<body><div class='post comments-open'>{text}</div></body>"):
        assert texts(spark, [page.format(n) for n in "abc"]) == [[f"Title {n}", f"Text of {n}."] for n in "abc"]


def test_layout_that_appears_late_on_a_large_host(spark):
    old = "<body><div class=main><h1>Old {0}</h1><p>Text {0}</p></div></body>"
    new = f"<body>{NOTICE}<div class=main>Posted {{0}}</div><article><h1>New {{0}}</h1><p>Text {{0}}</p></article></body>"
    found = texts(spark, [old.format(n) for n in range(1200)] + [new.format(n) for n in range(600)])
    assert found == ([[f"Old {n}", f"Text {n}"] for n in range(1200)]
                     + [[f"Posted {n}", f"New {n}", f"Text {n}"] for n in range(600)])


def test_text_after_elements_named_like_ones_without_markup(spark):
    page = ("<body><p>One <svg-icon name=a></svg-icon>two</p><template-x>three</template-x><p>four <svg class='a>b'/>five"
            "<svg viewBox='0 0 1 1'><path d='M0'/><text>no</text></svg></p><style >p{}</style><p>six</p></body><script")
    assert texts(spark, [page]) == [["One two", "three", "four five", "six"]]


def test_text_after_a_deep_chain_of_elements(spark):
    page = ("<body><div class=top><p>Menu</p></div><div class=ad><p>Buy</p>" + "<div>" * 400 + "deep" + "</div>" * 400
            + "<p>Still an advert for {0}</p></div><div class=text><p>Text {0}</p><p>More of the text {0}</p></div></body>")
    assert texts(spark, [page.format(n) for n in "abc"]) == [[f"Text {n}", f"More of the text {n}"] for n in "abc"]


def test_lone_blocks_whose_class_only_mentions_an_aside(spark):
    page = "<body><h1 class='banner-title'>Title {0}</h1><div class='text has-sidebar'>All of the text {0} in one block.</div><div class=ad>Buy {0}</div></body>"
    assert texts(spark, [page.format(n) for n in "abc"]) == [[f"Title {n}", f"All of the text {n} in one block."] for n in "abc"]

import time

from tierhouse.llm.main_text import extract_main_text, main_text

LONG = "The river runs to the sea and it was said that the old mill by the bridge is not for sale."


def test_article_without_its_surroundings():
    """A made-up page with everything that is not main text around and inside its article."""
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies on the site and it is fine for you to accept.</div>
    <article><header><h1>Caf&eacute; &amp; b&lt;r&gt;idge</h1></header><p>{LONG}<br>Yes.<script>var a = "<p>no</p>";</script>
    <p>One<b>word</b>,\n\t two&nbsp;&nbsp;words<!-- <p>no --> <div class="ad">{LONG}</div><p>x *** | 17
    <form><label>Mail</label><input name=a><button>Send</button></form><section id=comments><p>{LONG}</section></article>
    <aside>{LONG}</aside><div role="complementary">{LONG}</div><footer>&copy; us"""
    assert main_text(page) == f"Café & b<r>idge {LONG} Yes. Oneword, two words x *** | 17"


def test_page_without_an_article():
    links = "".join(f'<li><a href="/{i}">Link number {i} of the list</a></li>' for i in range(9))
    page = f"<body><ul>{links}</ul><div>Title</div><div>{LONG}</div><div>Short.</div><div>{LONG}</div><ul>{links}</ul><div>Imprint</div>"
    assert main_text(page) == f"Title {LONG} Short. {LONG}"


def test_article_inside_a_suspected_wrapper():
    """Made-up pages whose wrapper looks like boilerplate by its class or name."""
    menu, comments = "<nav>Home</nav>", f"<div id=comments><article>{LONG}</article></div>"
    for wrapper in ('div class="has-sidebar"', "form", 'div class="no-comments"'):
        assert main_text(f"<{wrapper}>{menu}<article><h1>Title</h1><p>{LONG}</p></article>") == f"Title {LONG}"
    assert main_text(f"<div class='has-sidebar'><article>Short.</article>{comments}</div>") == "Short."
    assert main_text(f"<article>Short.</article>{comments}") == "Short." and main_text(f"<div>{LONG}</div>{comments}") == LONG
    assert main_text(f"<div hidden><article>{LONG}</article></div><nav><article>{LONG}</article></nav>") == ""


def test_language_without_known_words():
    """Made-up pages without an article in Polish and Chinese."""
    polish = "Rzeka płynie przez stare miasto, gdzie wczoraj wieczorem wielu mieszkańców oglądało piękny zachód słońca nad mostem kamiennym."
    for text in (polish, "河水流过古老的城市" * 12):
        assert main_text(f"<nav>Menu</nav><div>{text}</div><div>{text}</div><footer>x</footer>") == f"{text} {text}"


def test_odd_pages(spark):
    assert main_text("<article>That it.</article>") == "That it."
    assert main_text("<p>a < b") == "" and main_text("<script>x") == "" and main_text("<" * 20_000) == ""
    rows = [(1, "u", None), (2, None, ""), (None, "u", "<main>x &lt;i&gt;</main>"), (3, "u", f"<article>{'<p>' + LONG}" * 3000), (1, "u", None)]
    pages = spark.createDataFrame([(h, i, u, 0) for i, u, h in rows], "html string, page_id long, url string, text int")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    assert got[1] == got[2] == ("", 0) and got[None] == ("x <i>", 5) and got[3][0] == " ".join([LONG] * 3000)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_layout_words_in_class_names():
    """Made-up pages as page builders write them."""
    assert main_text(f'<article><div class="elementor-widget-container"><p>{LONG}</p></div><div class="widget">{LONG}</div></article>') == LONG
    assert main_text(f'<div class="has-sidebar"><p>{LONG}</p><div class="sidebar">{LONG}</div></div>') == LONG
    assert main_text(f"<article><p title=it's>{LONG}</p><p>It's it.</p></article>") == f"{LONG} It's it."


def test_time_follows_the_length():
    begun = time.monotonic()
    for piece in ("<a", "<a href='", '<a x="', "<!--", "<div>", "<p></i>", "<div></span>", "<script>", "&#"):
        main_text(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - begun < 60

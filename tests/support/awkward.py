"""Small input tables covering the edge cases and malformed data the jobs must handle.

All data is synthetic, including the malformed pages and the usernames in URLs.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import count, product

START = datetime(2024, 4, 1, 23, 59, 50, tzinfo=UTC)
A = "https://jobs-a.example"
B = "https://www.jobs-b.example"
SHOP = "https://www.books.example"
A_SEARCH = f"{A}/search/vacancy?text="
B_SEARCH = f"{B}/vacancy/search/?keywords="
IMG = "https://img.books.example"
BLOGS = "https://blogs.example/subsite"

PAY_TEXTS = [
    "100\u202f000 – 150\u202f000 руб.",
    "от 250\xa0000 руб.",
    "До 120 000 ₽",
    "50 000 руб. до вычета",
    "От 3 000 до 4 000 USD на руки",
    "от 2 000 бел. руб.",
    "300000-400000 тенге",
    "По договорённости",
    "99999999999999999999 $",
    "оклад 5 €",
    " ",
    "9—7 сум",
    "007 грн",
]
HREFS = [
    "g",
    "./g",
    "g/",
    "/g",
    "//m.jobs-a.example",
    "?y",
    "g?y/../x",
    "#s",
    "g#s/../x",
    ";x",
    "",
    " ",
    ".",
    "./",
    "..",
    "../",
    "../g",
    "../../../../g",
    "/./g",
    "/../g",
    "g.",
    ".g",
    "..g",
    "./g/.",
    "g/../h",
    "/a//b/../..",
    "/a//../b",
    "?",
    None,
    "\xa0/padded\n",
    "/путь с пробелом",
    "mailto:hr@jobs-a.example",
    "javascript:void(0)",
    "x:../a/./b/../c",
    "x:a/../b",
    "x:..",
    "HTTPS://JOBS-A.example:8443/A/../b",
    "https://me:pw@books.example/",
    "ftp://books.example/",
    "https://books.example@evil.test/",
    "https://notjobs-a.example/",
    "https://jobs-a.example.x.test",
    "https://x.test/?u=https://jobs-a.example/",
    "https://[::1]:80/",
    "http:g",
    "///x",
    "1:2",
    "/",
]


class ResponseLogBuilder:
    """Build a response log with increasing sequence numbers and default fetch timestamps."""

    def __init__(self):
        self.rows, self.seq = [], count(10, 3)

    def add(self, kind, url, body=None, status=200, **columns):
        seq = next(self.seq)
        body = body if body is None or isinstance(body, str) else json.dumps(body)
        row = dict(seq=seq, kind=kind, url=url, status=status, body=body)
        self.rows.append(
            {"fetched_at": START + timedelta(seconds=seq - 10), **row, **columns}
        )


def _href(link):
    return "" if link is None else f' href="{link}"'


def card_a(
    title, link, pay=None, company=None, employer_mark="vacancy-serp__vacancy-employer"
):
    anchor = f'<a data-qa="vacancy-serp__vacancy-title"{_href(link)}>{title}</a>'
    pay = (
        f'<span data-qa="vacancy-serp__vacancy-compensation">{pay}</span>'
        if pay
        else ""
    )
    company = f'<a data-qa="{employer_mark}">{company}</a>' if company else ""
    return f'<div><span class="x g-user-content">{anchor}</span>{pay}{company}<p>text</div>'


def page_a(cards, next_url=None):
    pager = f'<a data-qa="pager-next"{_href(next_url)}>next</a>'
    return f'<div id="a11y-main-content">{"".join(cards)}</div>{pager}'


def card_b(title, link, pay="", company="", mark="f-test-vacancy-item"):
    salary = (
        '<span class="f-test-text-company-item-salary">'
        f"<span>{pay}</span><span>/мес</span></span>"
    )
    return f'<div class="c {mark}"><a target=_blank{_href(link)}>{title}</a>{salary}{company}</div>'


def page_b(cards, next_url=None, pager=True):
    page_button = (
        '<a class="b f-test-button-1">1</a>'
        if pager
        else '<a class="f-test-button-10">10</a>'
    )
    return f'{"".join(cards)}{page_button}<a class="f-test-button-dalshe"{_href(next_url)}>next</a>'


def book_list(cards, *pager):
    cards_html = "".join(
        f'<div class="js_product"><a class="c__link"{_href(link)}>'
        f'<div class="c__title">{title}</div></a></div>'
        for title, link in cards
    )
    return (
        f"{cards_html}"
        f'<div class="pagination">{"".join(f"<a{_href(url)}>n</a>" for url in pager)}</div>'
    )


def book_page(price="", gallery=(), cover=(), properties=()):
    return "".join(
        [
            f'<div class="price old">1</div><div class="price">{price}<sup>-15%</sup></div>',
            *(
                f'<div class="product-media__icon"><img data-src="{url}"></div>'
                for url in gallery
            ),
            *(
                f'<div class="product__image big"><img data-src="{url}"></div>'
                for url in cover
            ),
            *(
                f'<div class="product-prop"><div class="p__title">{name}</div>'
                f'<div class="p__value">{value}</div></div>'
                for name, value in properties
            ),
        ]
    )


def followers(ids, last_id=None, sort_value=None, label="name"):
    items = [dict(id=n, label=label, url=f"/u/{n}", image=None) for n in ids]
    return dict(
        rc=200, data=dict(items=items, lastId=last_id, lastSortingValue=sort_value)
    )


def _add_job_board_responses(log):
    hidden_card = card_a("Шаблон", "/vacancy/0")
    edge_case_cards = [
        card_a(
            "Ведущий <b>аналитик</b>", "/vacancy/1#top", PAY_TEXTS[1], "ООО&nbsp;Пример"
        ),
        "<DIV CLASS=promo>advert</DIV>",
        f"<!-- {hidden_card} --><script>var t='{hidden_card}'</script>",
        card_a("&nbsp;", "/vacancy/2"),
        card_a("Без ссылки", None),
        card_a("Повтор", "/vacancy/3", PAY_TEXTS[1], "Первая"),
        card_a("Повтор 2", "../vacancy/3", PAY_TEXTS[0]),
        card_a("Чужой", "https://notjobs-a.example/vacancy/4"),
        card_a("Старый адрес", "//m.jobs-a.example/vacancy/1"),
    ]
    log.add(
        "jobs_a_list",
        f"{A_SEARCH}R%26D+C%2B%2B",
        page_a([card_a("Старая", "/vacancy/9", PAY_TEXTS[6])]),
    )
    log.add(
        "jobs_a_list",
        f"{A_SEARCH}R%26D+C%2B%2B",
        page_a(edge_case_cards, "?text=long&amp;page=35"),
        304,
    )
    log.add("jobs_a_list", f"{A_SEARCH}R%26D+C%2B%2B", page_a([hidden_card]), 503)
    for page in range(40):
        card = card_a(
            f"Место {page}",
            f"/vacancy/{page % 17}",
            PAY_TEXTS[page % 13],
            f"Фирма {page % 3}",
        )
        url = f"{A_SEARCH}long" + (f"&page={page}" if page else "")
        next_url = f"?text=long&page={page + 1 if page < 39 else 30}"
        log.add(
            "jobs_a_list",
            url,
            page_a([card], next_url),
            fetched_at=START + timedelta(hours=page),
        )
    log.add(
        "jobs_a_list",
        A_SEARCH,
        page_a([card_a("Один", "v/5")], "gap"),
        final_url=f"{A}/moved/",
    )
    log.add("jobs_a_list", f"{A}/moved/gap", "busy", 429)
    log.add("jobs_b_list", f"{A}/moved/gap", page_b([]))
    log.add("jobs_a_list", f"{A}/moved/gap", None, None)
    log.add(
        "jobs_a_list",
        "no-scheme",
        page_a([card_a("Относительная", "/v"), card_a("Полная", f"{A}/v")]),
    )
    log.add(
        "jobs_a_list",
        f"{A_SEARCH}cut",
        page_a(edge_case_cards[:1])[:-60].rpartition("<")[0],
    )
    for index, heading in enumerate(
        ["Заголовок", "&nbsp;", None, "A &amp; B", "x", "y", "z"]
    ):
        body = (
            ("" if heading is None else f"<h1>{heading}</h1>")
            + f'<div data-qa="vacancy-salary"><span>{PAY_TEXTS[index]}</span><span></span></div>'
            + '<div class="description"><p>a'
            + f'<ul>{"<li>one <b>two</b><li> " * (index % 3 == 0)}</ul></div>'
        )
        log.add("jobs_a_detail", f"{A}/vacancy/{index}", body)
    log.add("jobs_a_detail", f"{A}/vacancy/7", "gone", 404)
    log.add("jobs_a_detail", "https://notjobs-a.example/vacancy/4", "")
    log.add(
        "jobs_a_detail",
        "https://m.jobs-a.example/vacancy/1",
        "",
        final_url=f"{A}/vacancy/1",
    )

    cards = [
        card_b(
            "Инженер <span>ПТО</span>", "/v/1.html", PAY_TEXTS[0], "<a>\n Завод </a>"
        ),
        card_b("Топ", "/v/2.html", PAY_TEXTS[1], mark="f-test-vacancy-item-promo"),
        card_b("Кассир", "/v/3.html", PAY_TEXTS[7], "<a target=_blank> в банк</a>"),
        card_b("", "/v/4.html"),
        card_b("Общая", f"{A}/vacancy/3", PAY_TEXTS[4]),
    ]
    log.add("jobs_b_list", f"{B_SEARCH}x", page_b(cards[:1], "?keywords=x&page=2"))
    for page in ("0", "2", "3", "03", "99999999999"):
        log.add("jobs_b_list", f"{B_SEARCH}x&page={page}", page_b(cards, "#again"))
    log.add("jobs_b_list", f"{B_SEARCH}x&period=1", page_b([], pager=False))
    for page in (0, 1):
        log.add(
            "jobs_b_list", f"{B_SEARCH}x&period=1&page={page}", page_b(cards[page:])
        )
    log.add("jobs_b_list", f"{B_SEARCH}nostart&page=0", page_b(cards))


def _add_bookshop_responses(log):
    cards = [
        (" Мир книг ", "/b/1"),
        ("Ёж и щука<br>том 2", "/b/2"),
        ("***", "/b/3"),
        ("", "/b/4"),
    ]
    log.add("book_list", f"{SHOP}/", book_list(cards, "/", "?page=1", None))
    next_page_cards = [
        ("Мир: книг!", "/b/5"),
        ("Без картинок", "/b/6"),
        ("Переезд", "/b/7"),
        ("Нет", "/b/8"),
    ]
    log.add(
        "book_list",
        f"{SHOP}/?page=1",
        book_list([*next_page_cards, ("Чужая", "https://x.test/b")], "/"),
    )
    properties = [
        ("Жанр", "Проза"),
        ("Пусто", " "),
        (" Автор ", " <a>Иванов</a>"),
        ("", "без имени"),
        ("Серия", " <a> <span>Классика</span></a>"),
        ("Жанр 2", " <div><span>Твёрдый</span></div>"),
        ("Жанр", "Поэзия"),
        ("Жанр", ""),
        ("жанр", "строчный"),
    ]
    gallery = [
        f"{IMG}/b/1.png?w=2",
        f"{IMG}/b/1.png?w=2",
        f"{IMG}/failed.png",
        f"{IMG}/stub.png",
    ]
    log.add(
        "book_detail", f"{SHOP}/b/1", book_page("1 ₽", properties=[("Старое", "да")])
    )
    log.add(
        "book_detail",
        f"{SHOP}/b/1",
        book_page("1 299,50 ₽", gallery, [f"{IMG}/c.png"], properties),
    )
    log.add(
        "book_detail",
        f"{SHOP}/b/2",
        book_page("нет", cover=[f"{IMG}/stub.png", f"{IMG}/.."]),
    )
    log.add(
        "book_detail",
        f"{SHOP}/b/3",
        book_page("5", [f"{IMG}/empty.png", f"{IMG}/dir/"]),
    )
    log.add("book_detail", f"{SHOP}/b/5", book_page("7", [f"{IMG}/a/1.png"]))
    log.add("book_detail", f"{SHOP}/b/6", book_page())
    log.add(
        "book_detail",
        f"{SHOP}/b/7",
        book_page("9", [f"{IMG}/failed.png"]),
        final_url=f"{SHOP}/new",
    )
    log.add("book_detail", "https://x.test/b", book_page("3"))
    images = [
        ("b/1.png?w=2", b"stub"),
        ("b/1.png?w=2", b"one"),
        ("a/1.png", b"\x00\xff"),
        ("c.png", b"stub"),
        ("stub.png", b"stub"),
        ("stub.png", None),
        ("empty.png", b""),
        ("..", b"up"),
        ("dir/", b"d"),
    ]
    for name, content in images:
        log.add("image", f"{IMG}/{name}", content=content)
    log.add("image", f"{IMG}/failed.png", status=304, content=b"cached")


def _add_news_responses(log):
    def front_page_a(*items):
        anchors = (
            f'<a{_href(url)}><span class="c__title">{title}</span></a>'
            for title, url in items
        )
        return (
            f'<div class="last24">{"".join(anchors)}</div>'
            '<div class="last24 ad"><a href=/ad></a></div>'
        )

    def card_c(title, url, source="", time=""):
        return (
            f'<div><a class="mg-card__link"{_href(url)}>{title}</a>'
            '<div><a class="mg-card__source-link">'
            f'{source}</a><span class="mg-card-source__time">{time}</span></div></div>'
        )

    home_url = "https://news-a.example/"
    log.add(
        "news_a_front",
        home_url,
        front_page_a(("Раз два три", "/1"), ("Без статьи", "/2"), ("", "/3")),
    )
    log.add(
        "news_a_front",
        home_url,
        front_page_a(("!!!", "/4"), ("Раз, два, три, четыре<b>!</b>", "/1#x")),
    )
    log.add(
        "news_a_front",
        home_url,
        front_page_a(("Общая", "/5"), ("Общая", "/5"), ("Слово", "/6"), ("x", None)),
    )
    log.add("news_a_front", home_url, front_page_a(("Раз два три", "/1")), 500)
    for page, date_text in (
        ("1", "09:41, 3 апреля 2024"),
        ("4", "31 февраля 2024"),
        ("5", "1 Мая 2024"),
    ):
        log.add(
            "news_a_article",
            home_url + page,
            f'<time class="topic-header__item x">{date_text}</time>',
        )
    items = (
        '<li><a href="/1">раз два ТРИ четыре</a><li>'
        '<a href="/2">Раз два три пять</a></li><li>advert'
    )
    log.add(
        "news_b_front",
        "https://news-b.example/",
        f'<ul class="l list_half">{items}</ul>',
    )
    for page, time in (
        ("1", "2024-04-12T01:30:00+03:00"),
        ("2", "2023-02-29T10:00:00+03:00"),
    ):
        body = (
            '<span class="breadcrumbs__text">x</span>'
            '<a class="breadcrumbs__link"><span> Агентство </span></a>'
            f'<span class="breadcrumbs__text" datetime="{time}"></span>'
        )
        log.add("news_b_article", f"https://news-b.example/{page}", body)
    for cards in (
        [card_c("слово", "/s?a=1&amp;b=2", "Бюро", "3 мая 2024"), "<div>advert</div>"],
        [
            card_c("Слово.", "/s?a=1&b=2", time="14:05"),
            card_c("Общая у всех", f"{home_url}5", time="вчера"),
        ],
        [card_c("Раз два шесть семь", "/t?x=1&copy=2", time="2024-04-02T10:00")],
    ):
        body = f'<div class="news-top-flexible-stories">{"".join(cards)}</div>'
        log.add("news_c_front", "https://news-c.example/", body)


def _add_wall_responses(log):
    def render_post(link, text="", likes="", shares="", views=None):
        return (
            f'<div id="post-1"><a class="post_link"{_href(link)}>'
            f'<span> {likes and "3 фев"} </span></a>{text}'
            f'<div class="_counter_anim_container">{likes}</div>'
            f'<div class="_share"><span class="_counter_anim_container">{shares}</span></div>'
            + (
                ""
                if views is None
                else f'<div class="like_views" title="{views}"></div>'
            )
            + '<div><div id="post-reply"></div></div></div>'
        )

    def render_wall(*posts):
        return f'<div id="page_wall_posts">{"".join(posts)}<div id="more"></div></div>'

    text = (
        '<div class="wall_post_text"> СКИДКА<br>10% &amp; </div>'
        '<div class="wall_post_text q">ещё</div>'
    )
    for scroll in range(8):
        posts = [
            render_post(
                f"/wall-1_{n}", text * (n % 2), f"{scroll}", f"{n % 2}", "12 345 раз"
            )
            for n in range(scroll)
        ]
        log.add(
            "wall",
            "https://wall.example/one",
            render_wall(*posts),
            502 if scroll == 2 else 200,
        )
    edge_case_posts = [
        render_post("/wall-1_1"),
        render_post(None, text),
        render_post("/photo9", text, "2,4K"),
        render_post("/wall-2_1"),
        render_post(
            "/wall-9_x/wall-3_1",
            '<div class="wall_post_text">100 скидок</div>',
            "4.1M",
            views="",
        ),
        render_post("/wall-4_x/wall-4"),
    ]
    log.add("wall", "https://wall.example/two", render_wall(*edge_case_posts))


def _add_api_responses(log):
    def cursor_url(path, last_id, sort_value):
        return f"{BLOGS}/{path}?lastId={last_id}&lastSortingValue={sort_value}&mode=raw"

    for url, body in [
        (f"{BLOGS}/subscribers/1", followers([99])),
        (f"{BLOGS}/subscribers/1", followers([2, 3, None, 1], 3, 1)),
        (cursor_url("subscribers/1", 3, 1), followers([3, 4], 1, "abc", label=None)),
        (cursor_url("subscribers/1", 1, "abc"), followers([5], 3, 1)),
        (cursor_url("subscribers/1", 8, 8), followers([8])),
        (f"{BLOGS}/subscriptions/1", followers([2, 2], 0, 5)),
        (f"{BLOGS}/subscribers/2", followers([3], 3, 7)),
        (f"{BLOGS}/subscriptions/2", followers([3], 4, 7)),
        (cursor_url("subscriptions/2", 4, 7), {**followers([6], 1, 1), "rc": 403}),
        (f"{BLOGS}/subscribers/3", json.dumps(followers([1]))[:-3]),
        (f"{BLOGS}/subscriptions/3", json.dumps(followers([1])) + " trailing"),
        (f"{BLOGS}/subscribers/4", dict(rc=200, data=None)),
        (
            f"{BLOGS}/subscriptions/4",
            dict(rc=200, data=dict(items=[5, None, dict(id=7)], lastId=7)),
        ),
        (f"{BLOGS}/subscribers/5", [followers([1])]),
        (f"{BLOGS}/subscriptions/5", followers([], 5, "")),
        (f"{BLOGS}/subscribers/5/extra", followers([1])),
    ]:
        log.add("followers", url, body)
    log.add("followers", f"{BLOGS}/subscribers/2", followers([77]), 203)

    repos = [
        dict(name="my_js2x-SHOP"),
        dict(license=dict(name="MIT")),
        5,
        dict(name="ёЖ.x"),
        dict(name=""),
    ]
    for user, body, status in [
        ("ann", [dict(name="cached")], 503),
        ("ann", None, 200),
        ("ann", repos * 2, 200),
        ("ann", [dict(name="later")], 200),
        ("Ann", [], 200),
        ("bob", '[{"name": "a"}, {"na', 200),
        ("bob", repos, 200),
        ("cy", dict(name="object"), 200),
        ("di", "[{'name': 'quotes'}]", 200),
        ("", [dict(name='"quoted"\n')], 200),
        ("unlisted", repos, 200),
        ("ed", "12", 200),
    ]:
        log.add("repos", f"https://api.code.example/users/{user}/repos", body, status)

    for city, body in [
        ("%D0%9E%D1%80%D1%91%D0%BB", [dict(lat=52.9, lon=36), dict(lat=1, lon=1)]),
        ("New+Town", [dict(lat=-1.23456789, lon=0.0000001)]),
        ("Nowhere", []),
        ("Nowhere", [dict(lat=1, lon=1)]),
        ("Half", [dict(lat=52.9)]),
        ("Cut", '[{"lat": 52.9, "lon": 36}'),
        ("Quiet", [dict(lat=5, lon=5)]),
    ]:
        log.add(
            "geocode",
            f"http://api.weather.example/geo/1.0/direct?q={city}&lang=ru",
            body,
        )
    for query, body in [
        ("lat=52.9000&lon=36.0", dict(name="Орёл", main=dict(temp=-3))),
        ("lat=52.9&lon=36", dict(main=dict(temp=4.5))),
        ("lon=0.0000001&flat=9&lat=-1.2345679", dict(name="Town", main={})),
        ("lat=5&lon=5", "<html>captcha</html>"),
        ("lat=5&lon=5", dict(name="Late", main=dict(temp=1))),
        ("lat=5&lon=5", dict(main=dict(temp="12"))),
        ("lat=5&lon=5", '{"main": {"temp": NaN}}'),
        ("lat=181&lon=5", dict(main=dict(temp=1))),
        ("lat=x&lon=", dict(main=dict(temp=1))),
    ]:
        log.add(
            "weather",
            f"https://api.weather.example/data/2.5/weather?{query}&lang=ru",
            body,
        )


def _make_responses(rng):
    log = ResponseLogBuilder()
    for add_responses in (
        _add_job_board_responses,
        _add_bookshop_responses,
        _add_news_responses,
        _add_wall_responses,
        _add_api_responses,
    ):
        add_responses(log)
    log.add("sitemap", "https://me@Jobs-A.example:8443/map", "", 301)
    for _ in range(40):
        fetched_at = START + timedelta(
            seconds=rng.choice([0, 5, 10, 14.999999, 20, 3600, 3605, 9000])
        )
        status = rng.choice([200, 200, 302, 429, 500, None])
        log.add(
            "book_list",
            rng.choice([f"{A}/", f"{A}/g"]),
            rng.choice("ab"),
            status,
            fetched_at=fetched_at,
        )
    rng.shuffle(log.rows)
    return log.rows


def _make_found_links(rng):
    base_urls = [f"{A}/b/c/d;p?q#f", A, f"{A_SEARCH}long", "relative/page", "mailto:x"]
    links = [(f"{A_SEARCH}long", "/p/0"), (A_SEARCH, "/p/0"), (f"{A}/g", "/p/25")]
    links += [(f"{A}/p/{n}", f"{m}") for n in range(40) for m in (n - 1, n, n + 1)]
    rows = []
    for row_id, (page, href) in enumerate(
        [*product(base_urls, HREFS), *links, *[(A, "/")] * 12]
    ):
        timestamp = START + timedelta(
            seconds=rng.choice([-3600, -3595, 0, 5, 21, 3605, 5400, 20000])
        )
        rows.append(
            (row_id, page, href, rng.choice([None, False, False, True]), timestamp)
        )
    return rows + rng.sample(rows, 40)


def _make_stored_vacancies(rng):
    links = [
        None,
        "",
        *[f"{A}/vacancy/1"] * 25,
        *(f"{A}/vacancy/{n}" for n in range(45)),
    ]
    column_choices = [
        [
            None,
            "Инженер R&D C++",
            "ИНЖЕНЕР  r&d c++",
            "Старший инженер-программист",
            "Long x",
            "***",
        ],
        [
            None,
            " ",
            "ООО\xa0«Пример»",
            " ООО «Пример»\n",
            "ооо пример",
            "Завод",
            "Завод",
        ],
        links,
        [None, 0, 100_000, 100_000, 199_999, 200_000, 250_000, 250_000_000],
        [None, 0, 0, 0, 0, 0, 150_000],
        [None, "", "USD", *["руб"] * 9],
        [None, True, False, False],
        [None, "jobs-a.example", A, A, "www.jobs-b.example", "www.jobs-b.example"],
        [
            START - timedelta(hours=hours)
            for hours in (0, 1, 23.5, 24, 25, 100, 101, 400)
        ],
    ]
    return [
        (n * 7, *map(rng.choice, column_choices)) for n in rng.sample(range(240), 240)
    ]


def _make_stored_edges(rng):
    def make_edge(owner, peer, kind):
        name = rng.choice(["Редакция блогов", "редакция блогов", "Анна", None])
        return (
            str(owner),
            name,
            kind,
            peer and dict(id=peer, name="n", url=None, image_url="i"),
            START,
        )

    kinds = ["subscriber", "subscription"]
    edges = [
        make_edge(rng.randint(1, 25), rng.randint(1, 25), rng.choice(kinds))
        for _ in range(130)
    ]
    edges += [
        make_edge(hub, n, kind)
        for hub in (1, 2)
        for n in range(3, 40, hub)
        for kind in kinds
    ]
    edges += [make_edge(n, n + 1, "subscription") for n in range(100, 130)]
    edges += [
        make_edge(owner, 7, "subscriber")
        for owner in ("007", "0200", "x", "", " 5", "-5", "1" * 19)
    ]
    edges += [
        make_edge(1, None, "subscriber"),
        make_edge(1, 300, "Subscriber"),
        make_edge(1, 301, None),
    ]
    edges += [
        ("1", "Редакция блогов", "subscriber", dict(id=None, name="no id"), START)
    ]
    return [(row_id, *row) for row_id, row in enumerate(edges)]


def _make_book_items(rng):
    column_choices = [
        [None, "", " ", *[f"{SHOP}/b/1"] * 6, *(f"{SHOP}/b/{n}" for n in range(12))],
        [None, None, "", "Мир книг", "Объём: ЩИ & Борщ 2", "***"],
        [None, None, 0, 100, 100, 250, 300],
        [
            None,
            None,
            [],
            [None],
            [f"{IMG}/failed.png"],
            [f"{IMG}/never#a/b"],
            [
                f"{IMG}/stub.png",
                None,
                f"{IMG}/a/1.png",
                f"{IMG}/b/1.png?w=2",
                f"{IMG}/stub.png",
            ],
        ],
        [
            None,
            None,
            [],
            [("Жанр", None)],
            [("Жанр 2", "x"), ("Жанр", "Проза"), ("А", "")],
        ],
        [START + timedelta(hours=hours) for hours in range(6)],
    ]
    rows = [
        (row_id, *map(rng.choice, column_choices))
        for row_id in rng.sample(range(70), 70)
    ]
    return rows + rows[:15]


def _make_scraped_fields(rng):
    texts = [
        None,
        "",
        " \n",
        "\xa0a\u202fb ",
        "c  d",
        "&amp; 🌸",
        "\u2003e\x85",
        "\x1cf",
    ]
    counters = [
        "37",
        "1.2K",
        "1,2345K",
        "4.1M",
        "12\xa0345 просмотров",
        "2.9",
        "3.K",
        "5k",
        "K",
        "-1",
        "9" * 17 + "K",
    ]
    values_by_field = {
        ("vacancy", "salary"): PAY_TEXTS,
        ("vacancy", "company"): texts,
        ("post", "text"): texts,
        ("post", "likes"): counters,
        ("post", "views"): counters,
        ("news", "date"): [
            "2022-04-12T01:30:00+03:00",
            "2022-04-12",
            "2023-02-29T1",
            "2022-04-12 10:00",
            "0000-01-01",
            "14:05, 12 апреля 2022",
            "1 МАЙ\xa02020",
            "31 июн 2020, 1 июл 2020",
            "14:05",
            "3 ноя в 19:21",
            "112 мая 2020",
            "5 мая 20201",
            "3 часа 2020 5 дек 2021",
            "вчера",
        ],
        ("book", "price"): ["1 299 ₽", "499,50 ₽", "нет", "9" * 20, " ", "от 007"],
        ("book", "title"): texts,
        ("book", "url"): texts,
        ("book", "gallery"): ["", None, " ", "a.png", "b.png"],
        ("book", "cover"): ["", None, "c.png"],
    }
    rows = []
    for (entity, field_name), options in values_by_field.items():
        fragment_lists = [None, [], [None], *([text] for text in options)]
        fragment_lists += [rng.choices([*options, None, " "], k=3) for _ in range(8)]
        rows += [
            (rng.randint(1, 25), entity, field_name, fragments)
            for fragments in fragment_lists
        ]
    return [
        (row_id, *row) for row_id, row in zip(rng.sample(range(999), len(rows)), rows)
    ]


def make_edge_case_tables():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    record = dict(
        vacancy_name='Имя "в"\nкавычках',
        salary_min=5,
        by_agreement=False,
        site=None,
        other=[1],
    )
    archive = json.dumps(dict(vacancy=[[record, record], [], [{}]]), indent=2)
    menu = (
        '<nav><ul><li><a href="../x?a=1&amp;b#f"> A&nbsp;'
        "<b>B</b></a><li>plain<li><a>C</a></ul></nav>"
    )
    searches = [
        ("jobs_a", "R&D C++", 3, None),
        ("jobs_a", "R&D C++", 50, False),
        ("jobs_a", "R&D C++", 1, True),
        ("jobs_a", "long", 37, False),
        ("jobs_a", "long", 0, False),
        ("jobs_a", None, None, False),
        ("jobs_a", "", 2, False),
        ("jobs_a", "cut", 1, False),
        ("jobs_a", "ё ~*/%", -1, False),
        ("jobs_b", "x", 3, False),
        ("jobs_b", "x", 2**31 - 1, False),
        ("jobs_b", "x", None, False),
        ("jobs_b", "x", -1, True),
        ("jobs_b", "nostart", 5, False),
        ("books", None, None, True),
        ("books", "мир", 1, None),
        ("JOBS_A", "long", 1, False),
        (None, "x", 1, False),
        ("jobs_b", "ИНЖЕНЕР", 1, False),
        ("jobs_a", "арший инженер-програм", 1, False),
    ]
    return dict(
        responses=_make_responses(rng),
        found_links=_make_found_links(rng),
        stored_vacancies=_make_stored_vacancies(rng),
        stored_edges=_make_stored_edges(rng),
        book_items=_make_book_items(rng),
        scraped_fields=_make_scraped_fields(rng),
        searches=[(row_id, *search) for row_id, search in enumerate(searches)],
        cities=zip(
            [
                "Орёл",
                "Орёл",
                "орёл",
                "New Town",
                "Nowhere",
                "Half",
                "Cut",
                "Quiet",
                "",
                None,
            ]
        ),
        code_accounts=zip(
            ["ann", "ann", "Ann", "ann ", "bob", "cy", "di", "ed", "", None]
        ),
        tracked_users=[
            ("1", "Редакция блогов"),
            ("1", "Анна"),
            ("1", None),
            ("2", "Анна"),
            ("3", None),
            ("4", "Анна "),
            ("5", ""),
            ("", "Пусто"),
            (None, "Без номера"),
            ("2", "Анна"),
        ],
        vacancy_archives=[
            ("whole.json", archive),
            ("cut.json", archive[:-4]),
            ("twice.json", archive * 2),
            ("null.json", None),
            ("blank.json", ""),
            ("foreign.json", '{"news": []}'),
            ("none.json", '{"vacancy": []}'),
            ("list.json", f"[{archive}]"),
            ("text.json", '{"vacancy": "x"}'),
        ],
        pages=[
            (
                1,
                "https://a.test/p/q",
                f'<html lang=" en "><title> T &lt;1 </title>{menu}{menu}',
            ),
            (2, None, menu.replace("../x", "https://b.test/")),
            (3, "https://a.test", None),
            (4, "https://a.test", ""),
            (
                5,
                "x",
                f"<script>'{menu}'</script><!-- {menu} -->"
                "<article><div><h1>deep</h1></div><h1>Top</h1>",
            ),
            (
                6,
                "x",
                f"{menu}<footer>&copy; a.example © &middot; more\nlines<b>bold</footer>",
            ),
        ],
    )

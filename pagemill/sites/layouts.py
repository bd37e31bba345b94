"""Selectors for extracting fields from each kind of page.

All item lists use ``title`` for the name or headline and ``link`` for the URL, so the same
operators work for vacancies, books, news and posts.
"""

from pagemill.functions.amounts import counter, price
from pagemill.functions.text import as_lines
from pagemill.operators.fields import (
    attribute,
    all_attributes,
    all_texts,
    exists,
    first_text,
    items,
    link,
    own_text,
    text,
)

# Job board A.

BOARD_A_CARDS = items(
    "div#a11y-main-content:first > *",
    title=text("span.g-user-content:first > *"),
    link=link("span.g-user-content:first > *"),
    company=text("a[data-qa=vacancy-serp__vacancy-employer]"),
    pay=text("span[data-qa=vacancy-serp__vacancy-compensation]"),
)
BOARD_A_TITLE_ANCHORS = items(
    "a[data-qa*=__vacancy-title]", title=first_text(""), link=link("")
)
BOARD_A_DETAIL = {"detail_pay": all_texts("div[data-qa=vacancy-salary] > span")}

# Job board B.

BOARD_B_CARDS = items(
    "div.f-test-vacancy-item",
    title=text("a"),
    link=link("a"),
    company=text("a:nth(2)"),
    pay=text("span.f-test-text-company-item-salary:first > *"),
)
BOARD_B_CARDS_WITH_PROMOTED = items(
    "div[class*=f-test-vacancy-item]",
    title=all_texts("a[target*=_blank]"),
    link=link("a[target*=_blank]"),
    pay=all_texts("span[class*=item-salary] > span"),
)
BOARD_B_HAS_PAGER = exists("a.f-test-button-1")

VACANCY_CARDS = {"jobs_a_list": BOARD_A_CARDS, "jobs_b_list": BOARD_B_CARDS}

# Bookshop.

BOOK_CARDS = items(
    "div[class*=js_product]",
    title=first_text("div[class*=__title]"),
    link=link("a[class*=__link]"),
)
BOOK_PRICE = first_text("div[class=price]", then=price)
# A property's value can appear in one of four elements, listed here in order of precedence.
BOOK_PROPERTIES = items(
    "div[class=product-prop]",
    name=text("> div[class*=__title]"),
    in_cell=own_text("> div[class*=__value]"),
    in_link=own_text("> div[class*=__value]:first > a"),
    in_link_span=text("> div[class*=__value]:first > a > span"),
    in_block_span=text("> div[class*=__value]:first > div > span"),
)
BOOK_DETAIL = {
    "price": BOOK_PRICE,
    "gallery": all_attributes("div[class=product-media__icon] > img", "data-src"),
    "cover": all_attributes("div[class*=product__image] > img", "data-src"),
    "properties": BOOK_PROPERTIES,
}

# Links to follow from search result pages: detail pages and the next result page.
DETAIL_LINKS = {
    "jobs_a_list": BOARD_A_TITLE_ANCHORS.only("link"),
    "jobs_b_list": BOARD_B_CARDS.only("link"),
    "book_list": BOOK_CARDS.only("link"),
}
NEXT_LINKS = {
    "jobs_a_list": link("a[data-qa*=pager-next]"),
    "jobs_b_list": link("a[class*=f-test-button-dalshe]"),
    "book_list": link("div[class*=pagination] > a[href]:last"),
}

# News sites.

NEWS_A_ITEMS = items(
    "div[class=last24] a", title=first_text("span[class*=__title]"), link=link("")
)
NEWS_A_ARTICLE = {"written_time": first_text("time[class*=topic-header__item]")}

NEWS_B_ITEMS = items(
    "ul[class*=list_half] li", title=first_text("> a"), link=link("> a")
)
NEWS_B_ARTICLE = {
    "agency": first_text("a[class*=breadcrumbs__link] > span"),
    "iso_time": attribute("span[class*=breadcrumbs__text][datetime]", "datetime"),
}

NEWS_C_ITEMS = items(
    "div[class*=news-top-flexible-stories] > div",
    title=first_text("a[class*=mg-card__link]"),
    link=link("a[class*=mg-card__link]"),
    card_source=first_text("a[class*=mg-card__source-link]"),
    card_time=first_text("span[class*=mg-card-source__time]"),
)

# Social network walls.

WALL_POSTS = items(
    "div[id*=page_wall_posts] > div[id*=post]",
    link=link("a[class*=post_link]"),
    text=all_texts("div[class*=wall_post_text]", then=as_lines),
    date=first_text("a[class*=post_link]:first > span"),
    likes=first_text("div[class*=_counter_anim_container]", then=counter),
    share=first_text(
        "div[class*=_share] > span[class*=_counter_anim_container]", then=counter
    ),
    like_views=attribute("div[class*=like_views]", "title", then=counter),
)

# Item extractors (cards, news items or posts) for each kind of listing page.
LISTED_ITEMS = {
    **VACANCY_CARDS,
    "book_list": BOOK_CARDS,
    "news_a_front": NEWS_A_ITEMS,
    "news_b_front": NEWS_B_ITEMS,
    "news_c_front": NEWS_C_ITEMS,
    "wall": WALL_POSTS,
}

# The footer ends a site's template, so a page with one is complete even with no search results.
HAS_FOOTER = exists("footer")
# Checks for each page kind's expected content, which captcha pages and empty responses lack.
HAS_CONTENT = {
    **{
        kind: exists(extractor.selector.path)
        for kind, extractor in LISTED_ITEMS.items()
    },
    "jobs_a_detail": exists("div.description"),
    "book_detail": exists("div[class^=product]"),
    "news_a_article": exists("h1"),
    "news_b_article": exists("h1"),
}

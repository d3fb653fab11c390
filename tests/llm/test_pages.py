"""Main texts of web pages in many layouts; all pages are made up for the tests."""

from __future__ import annotations

import pytest

from rillet.llm.pages import main_text, marked

A, B, C = ("Some long text of the first part. " * 6).strip(), ("More text in the second part. " * 4).strip(), ("The last part. " * 9).strip()
SHORT = "<div><p>x</p><p>y</p></div>" * 4


@pytest.mark.parametrize(
    ("page", "wanted"),
    [
        (f"<article class='post has-sidebar'><p>{A}</p></article>", [A]),
        (f"<div class='sidebar'><article><p>{A}</p></article></div>", [A]),
        (f"<article><p>{A}</p><ul><li>1<li>2<li>3<li>4</ul><p>{B}</p></article>", [A, "1", "2", "3", "4", B]),
        (f"<article><p>{A}</p><div class='search-engines'>{B}</div></article>", [A, B]),
        (f"<article><p>{A}</p></article><div class='deal-box'><p>{B}</p></div><div class='responses'><p>{C}</p></div>", [A]),
        (f"<main><article><p>{A}</p></article><div class='deal-box'>{B}</div></main>", [A]),
        (f"<article><p>{B}</p><article class='comment'><p>{A} {A}</p></article></article>", [B]),
        (f"<article><p>{B}</p></article><section class='comments'><article><p>{A} {A}</p></article></section>", [B]),
        (f"<article><p>{A}</p><div class='ad-box'>{B}</div><div class='comments-list'><p>{C}</p></div></article>", [A]),
        (f"<body><div><section><p>{A}</p></section>{SHORT}<section><p>{B}</p></section></div><div>footer</div></body>", [A, *"xyxyxyxy", B]),
        (f"<body><section><p>{A}</p></section><section><p>{B}</p></section><footer>{C}</footer></body>", [A, B]),
        (f"<body><div>menu</div><div><h1>Head</h1><p>{A}</p><p>end</p></div><div>about</div></body>", ["Head", A, "end"]),
        (f"<body><div><p>{A}</p></div><div><p>{B}</p></div></body>", [A]),
        ("<p>only this</p>", ["only this"]),
        (f"<nav>{A}</nav><form><article>{B}</article></form>", []),
    ],
)
def test_layouts(page, wanted):
    assert main_text(page) == "\n".join(wanted)


def test_marks_are_whole_names():
    assert all(marked(f'class="{c}"') for c in ("ad", "post comments", "mainNav", "site-footer nav-bar", "share-buttons", "comment-list"))
    assert not any(marked(f'class="{c}"') for c in ("has-sidebar", "search-engines", "cookie-recipes", "post", "comments-open", ""))

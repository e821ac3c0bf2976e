"""Labelled example pages for training the article extractor.

Each layout is a small page made up for training. Elements marked data-main="1" belong to
the article and data-main="0" takes their contents out again; P stands for a paragraph,
S for a short sentence and W for one to four words, all filled with random syllables.
"""

from __future__ import annotations

import random
import re

LAYOUTS = (
    """<nav><ul><li><a>W</a></li><li><a>W</a></li><li><a>W</a></li></ul></nav><div class="ad">S</div>
    <article data-main="1"><h1>S</h1><p>P</p><p>P</p><p>S</p><p>W.</p></article><footer>&copy; W &middot; S</footer>""",
    """<header><a>W</a><p>S</p></header><main><article data-main="1"><h1>W</h1><p>S</p><p>P</p><ul><li>S</li><li>S</li></ul>
    <blockquote>P</blockquote><div class="ad" data-main="0">S</div><p>P</p></article><section class="comments"><h2>W</h2>
    <div class="comment"><p>P</p></div><div class="comment"><p>S</p></div></section></main><footer><p>S</p><a>W</a></footer>""",
    """<div class="cookie-notice"><p>P</p><button>W</button></div><div id="menu"><a>W</a> <a>W</a> <a>W</a></div>
    <div class="content" data-main="1"><h1>S</h1><p>P</p><h2>W</h2><p>P</p><p>P</p></div>
    <div class="sidebar"><h3>W</h3><p>S</p><ul><li><a>S</a></li><li><a>S</a></li></ul></div><div id="footer">S</div>""",
    """<header><h1>W</h1><nav><a>W</a><a>W</a></nav></header><div role="main"><div class="post"><div class="entry" data-main="1">
    <h2>S</h2><p>P</p><p>S</p><p>P</p><table><tr><td>W</td><td>W</td></tr></table></div></div></div>
    <div id="comments"><ol><li><p>P</p></li><li><p>S</p></li></ol><form><label>W</label><textarea>W</textarea></form></div>""",
    """<aside class="notice"><p>S</p></aside><main data-main="1"><h1>S</h1><p>P</p><p>P</p><aside data-main="0"><p>P</p></aside>
    <p>P</p><form data-main="0"><p>S</p><label>W</label></form><p>S</p></main><aside><h3>W</h3><p>P</p></aside><footer>S</footer>""",
    """<div class="banner"><p>S</p></div><div class="nav"><a>W</a><a>W</a></div><article data-main="1"><header><h1>S</h1></header>
    <p>P</p><p>P</p><section><h2>W</h2><p>P</p></section><div class="share" data-main="0"><a>W</a><a>W</a></div>
    <section class="comments" data-main="0"><p>P</p><p>S</p></section></article><div class="related"><a>S</a><a>S</a></div>
    <div class="copyright">S</div>""",
    """<table><tr><td><a>W</a><a>W</a><a>W</a></td><td data-main="1"><h1>S</h1><p>P</p><p>P</p><p>P</p></td></tr></table><p><a>W</a> <a>W</a></p>""",
    """<article data-main="1"><p>S</p></article><footer>S</footer>""",
    """<div class="promo sponsored"><p>P</p></div><div class="story" data-main="1"><p>P</p><p>P</p><p>P</p></div>
    <div class="newsletter"><p>S</p><form><input><button>W</button></form></div><footer><p>P</p></footer>""",
)

SYLLABLES = ("ba", "co", "de", "fi", "gu", "la", "me", "no", "pe", "ri", "so", "tu", "ve", "an", "er", "in", "on", "st")


def example_pages(copies: int = 25, seed: int = 11) -> list[str]:
    """Every layout filled copies times."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high)))

    fill = {"P": lambda: f"{words(15, 90).capitalize()}, {words(5, 40)}.", "S": lambda: words(4, 14).capitalize() + rng.choice([".", ""]),
            "W": lambda: words(1, 4).capitalize()}
    return [re.sub(r"\b[PSW]\b", lambda m: fill[m[0]](), layout) for layout in LAYOUTS for _ in range(copies)]

"""A small labelled table of web pages, written for this library.

Elements that carry the attribute ``KEEP`` hold main text; all other blocks
surround it.
"""

KEEP = "data-main-text"

PAGES = (
    """<html><head><title>Harbour reopens</title></head><body>
    <header><a href="/">The Daily Shore</a><p>News from the coast since 1902</p></header>
    <nav><ul><li><a href="/news">News</a></li><li><a href="/sport">Sport</a></li><li><a href="/mail">Contact</a></li></ul></nav>
    <article data-main-text><h1>Harbour reopens after storm</h1>
    <p>The harbour opened again on Monday, two weeks after the storm had torn away its eastern wall and sunk three boats.</p>
    <p>Really.</p><p>Fishermen said that <a href="/ice">the ice house</a> would follow by the end of the month.</p></article>
    <section class="comments"><h3>Comments</h3><p>I was there on Monday and it was wonderful to see all the boats again after so long.</p>
    <p>Great news!</p></section>
    <aside><h3>Most read</h3><p><a href="/1">Ferry prices rise for the third time</a></p><p>Sign up for our letter about the sea.</p></aside>
    <footer>&copy; The Daily Shore &middot; All rights reserved</footer></body></html>""",
    """<body><div class="cookie-notice">We use cookies to make this site better for you. <a href="#">Accept</a></div>
    <div id="menu"><a href="/a">Home</a> <a href="/b">Recipes</a></div>
    <div class="recipe"><h1 data-main-text>Plain bread</h1>
    <p data-main-text>Mix the flour, the water, the salt and the yeast, and leave the dough in a warm place until it has doubled.</p>
    <p data-main-text>Bake it for forty minutes in a hot oven and let it cool on a rack before you cut the first slice.</p></div>
    <div class="ad">Buy the best ovens in town today and save a quarter of the price until Sunday night.</div>
    <form action="/s"><label>Your e-mail</label><button>Send</button></form>
    <div class="footer">Made with love in a small kitchen. <a href="/imprint">Imprint</a></div></body>""",
    """<body><main data-main-text><h1>Minutes of the meeting</h1><ul><li>Budget</li><li>Roof of the hall</li></ul>
    <table><tr><td>Votes for</td><td>12</td></tr></table><p>The chair closed the meeting at nine and thanked everybody for coming.</p>
    <blockquote>We shall mend the roof.</blockquote></main><div class="share"><a href="#">Share</a> <a href="#">Print</a></div>
    <div class="related"><p><a href="/x">Minutes of the last meeting</a></p><p>Next meeting: first of May in the hall behind the church.</p></div></body>""",
    """<body><table><tr><td><a href="/1">One</a></td><td><a href="/2">Two</a></td><td><a href="/3">Three</a></td></tr></table>
    <p data-main-text>My grandfather kept bees behind the house, and every summer we carried the frames into the kitchen.</p>
    <p data-main-text>He never wore gloves, and as far as I remember he was never stung more than once or twice in a year.</p>
    <p><a href="/next">Next story</a> | <a href="/last">Last story</a></p><p>Visitors: 1204</p></body>""",
    """<body><div class="ad">Cheap flights to the islands, from nineteen a seat, if you book before the end of this week.</div>
    <article><header><h1 data-main-text>Night train</h1></header><p data-main-text>No.</p>
    <p data-main-text>The night train left an hour late, and nobody on the platform seemed to mind.</p>
    <div class="advert">Sleep well with our pillows.</div><h2 data-main-text>Morning</h2><p data-main-text>Fog.</p>
    <section class="comments"><article class="comment"><p>My train was late too, but I did mind it a great deal, to be honest.</p></article>
    </section></article><footer><p>Written by a traveller who prefers trains to planes whenever there is a choice.</p></footer></body>""",
)

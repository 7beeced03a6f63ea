"""Small labelled pages, made up for training the text extractor.

The comments ``main`` and ``rest`` label the blocks that follow them. The pages cover the layouts
that the extractor should tell apart: with and without semantic elements, with and without telling
class names, with short paragraphs in the main text and long ones outside it.
"""

PAGES = (
    # A semantic layout with a short paragraph, an advert and comments.
    """<html><head><title>Tides</title></head><body><header><a href="/">Coast News</a> <a href="/w">Weather</a></header>
    <nav><ul><li><a href="/a">Home</a></li><li><a href="/b">Ports</a></li><li><a href="/c">Boats</a></li></ul></nav>
    <div class="ad">Buy two anchors and get a rope for free this week only.</div>
    <article><!--main--><h1>Why tides differ from port to port</h1><p>The shape of a bay decides how high the water
    climbs, because a long and narrow inlet pushes the same wave into less and less room on its way in.</p>
    <p>It is that simple.</p><p>Some harbours see a rise of ten metres, others hardly notice the moon at all, and both
    can lie on the same coast within a day of sailing.</p><!--rest-->
    <section class="comments"><h2>Comments</h2><p>I have sailed there for thirty years and never saw the water fall as
    low as it did last spring, when we had to wait for hours.</p><p>Great read!</p></section></article>
    <aside><h3>Most read</h3><ul><li><a href="/1">Ten knots to know</a></li><li><a href="/2">Storm season begins</a></li></ul>
    <p>Sign up for our letter and get the best stories of the week in your mailbox every Friday morning.</p></aside>
    <footer>Copyright Coast News. <a href="/i">Imprint</a></footer></body></html>""",
    # Plain containers with names.
    """<body><div id="top-menu"><a href="/">Start</a> <a href="/r">Recipes</a> <a href="/k">Kitchen</a></div>
    <div class="cookie-notice">We use cookies to make this site work and to learn how visitors use it. Do you agree?</div>
    <div id="content"><!--main--><h2>Bread without kneading</h2><p>Mix flour, water, salt and very little yeast in the
    evening, cover the bowl and leave it on the table until the next day.</p><p>Heat the pot first.</p>
    <ul><li>500 g of flour</li><li>350 ml of water</li></ul><p>Then bake the loaf under its lid for half an hour and
    without it until the crust is as dark as you like it.</p><!--rest--></div>
    <div class="sidebar"><p>Anna bakes, writes and teaches in a small town, and has published three books about bread.</p>
    <a href="/about">More about Anna</a></div><div class="newsletter"><form>Your address <input name="m"></form></div></body>""",
    # No names at all: only words and links tell.
    """<body><div><a href="/1">Index</a> | <a href="/2">Archive</a> | <a href="/3">Contact</a></div>
    <div><!--main--><p>The old railway station has stood empty since the last train left it, and the town has argued
    about its future for nearly as long as it once argued about building it.</p>
    <p>Now a group of neighbours wants to open a library in the waiting hall, with a <a href="/m">map room</a> in the
    former ticket office and a garden between the tracks.</p><!--rest--></div>
    <div><a href="/4">Next story</a> <a href="/5">Previous story</a></div><div>All rights reserved</div></body>""",
    # A list of links, with no main text.
    """<body><nav><a href="/x">Home</a></nav><ul><li><a href="/l1">Cheap flights to the islands</a></li>
    <li><a href="/l2">Hotels near the harbour with a view of the sea</a></li><li><a href="/l3">Rent a car</a></li></ul>
    <footer><p>Prices change daily and hold while places last; please see the terms of each partner for details.</p></footer></body>""",
    # A short article between long notices.
    """<body><div class="banner notice"><p>This site will be offline for maintenance on Sunday from two to four in the
    morning; please save your work before that time and log in again later.</p></div>
    <main><!--main--><h1>Closed</h1><p>The pool stays closed today.</p><!--rest--></main>
    <div class="related"><p>You may also like</p><a href="/p">Opening hours of all pools in the region</a></div></body>""",
    # A page without any structure.
    """<!--main--><p>Dear all, the meeting moves to Thursday because the hall is taken on Wednesday, and we will start
    half an hour earlier than usual.<p>Please bring the plans.<p>Those who cannot come may send their vote by letter.""",
    # An article with linked words and a table; forms and shares around it.
    """<body><header><h1>City Journal</h1><form>Search <input></form></header><article><header><!--main--><h1>Bridges</h1>
    </header><p>All <a href="/b1">seven bridges</a> were <a href="/b2">repaired</a>.</p><table><tr><td>North</td><td>1911</td>
    </tr><tr><td>South</td><td>1934</td></tr></table><p><a href="/b3">The plans of 1911</a></p><!--rest-->
    <div class="share"><a href="/f">Share</a> this story with friends</div><footer>Filed under <a href="/t">Transport</a>
    </footer></article></body>""",
)

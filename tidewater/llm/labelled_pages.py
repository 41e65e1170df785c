"""Made-up web pages with labels, from which the main-text model learns.

The attribute data-main says whether an element is main text (1) or not (0); it holds for
all elements inside until one says otherwise.  Some pages are written out; many more are put
together from articles, places for them and things around them, each under many names.
"""

from itertools import cycle, islice

WRITTEN = [
    """<body><header data-main="0"><a href="/">Harbour News</a><form><input name="q"><button>Search</button></form></header>
    <nav><ul><li><a href="/a">World</a></li><li><a href="/b">Ports</a></li><li><a href="/c">Ships</a></li></ul></nav>
    <article data-main="1"><h1>New lock opens</h1><p>The new lock opened on Monday after two years of work, and the first ships passed
    it before noon without any delay.</p><p>It works.</p><p>Pilots had trained for it since spring. The old lock stays open for small boats.</p>
    <div class="share" data-main="0"><a href="#">Share</a> <a href="#">Mail</a></div><h2>What comes next</h2><p>Dredging goes on.</p>
    <ul><li>The quay is raised by a metre.</li><li>Two cranes are moved.</li></ul></article>
    <aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Storm closes the port</a></li><li><a href="/2">Ferry fares rise</a></li></ul></aside>
    <footer><p>&copy; Harbour News. All rights reserved.</p><a href="/terms">Terms</a></footer></body>""",
    """<body><div class="cookie notice banner">We use cookies to make this site better. By staying you accept them. <a href="/p">More</a></div>
    <div id="header"><a href="/">Garden notes</a></div><div id="menu"><a href="/1">Home</a> <a href="/2">About</a></div>
    <div id="content" data-main="1"><div class="post entry"><h1>Planting beans</h1><p>Beans want warm soil. Wait until the nights are mild,
    then put the seeds a finger deep and a hand apart, and water them well.</p><p>Keep slugs away.</p><blockquote>Sow late, reap early.</blockquote></div>
    <div class="comments" id="comments" data-main="0"><h3>Comments</h3><div class="comment"><p>I tried this last year and it worked very well for me, thank you for writing it down!</p></div>
    <div class="comment"><p>Nice.</p></div><form><textarea></textarea><label>Your name</label></form></div></div>
    <div id="sidebar"><p>Subscribe to our newsletter and get a free calendar.</p></div><div id="footer">Made in the garden. Contact us.</div></body>""",
    """<body><nav class="menu"><ul><li><a href="/x">Start</a></li><li><a href="/y">Guide</a></li></ul></nav><div class="ad">Buy two pumps and get a third one free, only this week in our shop.</div>
    <main data-main="1"><section><h1>Installing the pump</h1><p>Close the valve first.</p><p>Then loosen the four screws and lift the old pump out; some water will follow, so have a bucket at hand.</p>
    <table><tr><th>Part</th><th>Number</th></tr><tr><td>Screw</td><td>4</td></tr></table><pre>pump --test</pre></section><section><h2>Testing</h2><p>Open the valve.</p></section></main>
    <div class="related links"><h4>Related</h4><a href="/r">Valves</a></div><footer>&copy; Pump works &middot; We build pumps for houses and farms. Call us any day.</footer></body>""",
    """<body><div class="top header"><p>Call us today</p></div><div class="advert promo sponsored"><p>Our sponsor has a new car. It is fast and quiet, and you can drive it this weekend.</p></div>
    <article data-main="1"><h1>A short walk</h1><p>We left at dawn.</p><p>The path follows the river for an hour and then climbs through the woods to a small chapel with a view of the whole valley.</p>
    <div class="ad" data-main="0">Boots at half price. Order now.</div><p>Lunch.</p><p>The way back is shorter.</p></article>
    <section class="comments responses"><p>We did the same walk in autumn and the colours were wonderful, go there in October.</p></section>
    <footer><div>Walks and more</div><ul><li><a href="/i">Imprint</a></li></ul></footer></body>""",
    """<body><div class="wrapper"><div class="navigation"><a href="/">Home</a></div><div class="main article text" data-main="1"><h1>Bread</h1><div>Mix flour, water and salt. Leave the dough alone for a night.</div>
    <div>Bake it hot.</div><ol><li>Heat the oven.</li><li>Wait.</li></ol></div><div class="login signup form"><p>Sign in to save this recipe to your own list.</p></div>
    <div class="popup alert notice"><p>Our shop is closed on Friday. We are sorry for that.</p></div></div></body>""",
    """<body><ul class="breadcrumbs"><li><a href="/">Home</a></li><li><a href="/n">Notes</a></li></ul><article data-main="1"><h1>Tides</h1><p>The sea rises twice a day.</p><p>Why?</p>
    <p>The moon pulls at the water, and the earth turns below it, so every coast meets two bulges of water between one moonrise and the next.</p><figure><figcaption>High water in March.</figcaption></figure></article>
    <aside><p>Tide tables for the whole year are in our almanac. It costs little and lasts long.</p></aside><footer><p>Written by the coast guard. Use it at your own risk, and tell us about mistakes.</p></footer></body>""",
]

ARTICLES = [
    """<h1>The bridge is open again</h1><p>After ten months of repairs the old bridge carries traffic again, and the detour through the valley is closed.</p>
    <p>Nobody was sorry.</p><ul><li><a href="/map">Map of the works</a></li><li><a href="/cost">What it cost</a></li><li><a href="/plan">Plans for the next years</a></li></ul>
    <p>The town will look at the second arch in spring, when the water is low enough to work below it.</p>""",
    """<h1>Eine ruhige Woche</h1><p>Am Montag blieb es trocken, und die Bauern brachten das letzte Heu ein, bevor am Abend Wolken aufzogen.</p><p>Dann kam Regen.</p>
    <h2>Ausblick</h2><p>Zum Wochenende wird es wieder freundlich, nur an der Küste weht noch ein frischer Wind aus Norden.</p>""",
    """<h2>Un jardin en ville</h2><p>Les voisins ont planté des tomates et des fleurs sur le toit, et tout le monde peut venir les arroser le soir.</p>
    <blockquote>On se parle enfin.</blockquote><p>Le jardin est ouvert.</p><ol><li>Prenez un arrosoir.</li><li>Montez.</li></ol>""",
    """<h1>Counting birds</h1><p>Short days are good for counting.</p><div>Stand still for ten minutes and write down every bird that you hear or see, even the common ones that nobody looks at.</div>
    <table><tr><td>Crows</td><td>12</td></tr><tr><td>Wrens</td><td>3</td></tr></table><pre>sum = 15</pre><p>Send us the list</p>""",
    """<h1>Un camino largo</h1><p>El camino sube desde el puerto hasta la ermita y baja después entre viñas hasta el pueblo, donde hay agua y sombra.</p><p>Lleva pan.</p>
    <dl><dt>Distancia</dt><dd>Doce kilómetros</dd></dl><h3>Vuelta</h3><p>Un autobús vuelve cada hora.</p>""",
]
# Places of an article; plain ones put it straight into the body.
PLACES = ["{}", '<div data-main="1">{}</div>', '<article data-main="1">{}</article>', "{}", '<main data-main="1"><div>{}</div></main>',
          '<div class="page"><div class="body-text" data-main="1">{}</div></div>', '<section data-main="1">{}</section>', "{}",
          '<div id="content" data-main="1"><div class="entry">{}</div></div>', '<table><tr><td data-main="1">{}</td></tr></table>']
REMARKS = ["I have been there twice and liked it, but the way was longer than you say, so take something to drink with you.",
           "Thanks, this helped me a lot!", "Das stimmt nicht ganz, bei uns war es schon am Sonntag so weit.", "First! Who else is reading this at night?"]
BOXES = ["Get our best stories by mail every Friday. You can leave the list at any time.", "We use cookies to count visits. Choose what you allow.",
         "Today only: two for the price of one, and we bring it to your door.", "Sign in or make an account to go on reading.",
         "This site is being worked on, so some pages may be slow tonight."]
REMARK_NAMES = "comments replies discussion feedback responses reactions remarks respond thread disqus reader-comments user-comments guestbook opinions".split()
BOX_NAMES = """newsletter subscribe cookie consent gdpr advert ads sponsored promo banner offer signup login paywall notice alert popup modal overlay
    announcement sidebar widget related recommended popular trending share social toolbar breadcrumb pagination author-box teaser""".split()
EDGES = ['<header><a href="/">{0}</a> <a href="/s">Search</a></header>|<footer><p>{0}. All rights reserved.</p></footer>',
         '<nav><ul><li><a href="/1">World</a></li><li><a href="/2">Town</a></li><li><a href="/3">Weather</a></li></ul></nav>|<footer><ul><li><a href="/t">Terms</a></li><li>{0}</li></ul></footer>',
         '<div class="topbar">{0}</div><nav><a href="/1">One</a> <a href="/2">Two</a></nav>|<div class="bottom footer"><a href="/t">Terms</a> {0}</div>',
         '<ul class="nav"><li><a href="/">{0}</a></li><li><a href="/n">New</a></li></ul>|<footer>Write to us. We read every letter that reaches {0}.</footer>',
         '<nav><ul><li><a href="/x">Start</a></li><li><a href="/y">All pages of {0}</a></li></ul></nav>|<aside><h3>Most read</h3><ul><li><a href="/m">A long winter</a></li><li><a href="/o">Bread</a></li></ul><p>{0} comes out every day.</p></aside>',
         "|", '<header><h2>{0}</h2><p>News from here and there, every day since last year.</p></header>|']


MAIN = ' data-main="1"'


def put_together(count: int) -> list[str]:
    """Pages that each have an article, readers' remarks and a box or two, before, after or inside it."""
    pages = []
    remark_names, box_names = cycle(REMARK_NAMES), cycle(BOX_NAMES)
    for k, (article, place, edge) in enumerate(islice(zip(cycle(ARTICLES), cycle(PLACES), cycle(EDGES)), count)):
        name, remark = next(remark_names), [f"<p>{REMARKS[(k + i) % len(REMARKS)]}</p>" for i in range(1 + k % 3)]
        remarks = f'<{"section" if k % 2 else "div"} class="{name}" data-main="0"><h3>{name.title()}</h3>{"".join(f"<div>{r}</div>" for r in remark)}</{"section" if k % 2 else "div"}>'
        boxes = [f'<div {"id" if k % 3 else "class"}="{next(box_names)}" data-main="0"><p>{BOXES[(k + i) % len(BOXES)]}</p></div>' for i in range(3)]
        top, bottom = edge.format("The Daily Page").split("|")
        plain = place == "{}"
        inside = article.replace("</p>", f"</p>{boxes[0]}", 1) + (remarks if k % 4 == 0 else "")
        furniture = [f'<div data-main="0">{x}</div>' if plain and x else x for x in (top, bottom)]
        pages.append(f'<body{MAIN if plain else ""}>{furniture[0]}{boxes[1]}{place.format(inside)}'
                     f'{remarks if k % 4 else ""}{boxes[2]}{furniture[1]}</body>')
    return pages


PAGES = WRITTEN + put_together(60)

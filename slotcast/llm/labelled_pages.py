"""Small web pages, made up for training, whose main text is marked with the attribute data-main."""

LABELLED_PAGES = (
    """<html><head><title>Storm</title></head><body><header class="site-header"><a href="/">The Daily</a></header>
    <nav><ul><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul></nav>
    <div class="ad">Buy new shoes today and save a lot of money.</div>
    <article><h1 data-main>Storm reaches the coast</h1><p data-main>The storm reached the coast on <b>Monday</b> night.</p>
    <p data-main>Many trees fell, and trains were late.</p><aside><p>Related: ten tips for windy days.</p></aside>
    <p data-main>Repairs go on this week.</p><ul><li data-main>Bring a lamp.</li><li data-main>Stay at home.</li></ul></article>
    <section class="comments"><h2>Comments</h2><p class="comment">I saw it from my window, it was loud.</p></section>
    <footer><p>Copyright The Daily. All rights reserved.</p></footer></body></html>""",
    """<body><div id="top-menu" class="menu"><a href="/">Home</a> <a href="/about">About us</a></div>
    <div class="cookie-notice notice"><p>We use cookies to make this site better for you.</p><button>Accept</button></div>
    <div id="content" class="post-content"><h2 data-main>Baking bread</h2><p data-main>Mix flour, water and salt, then wait.</p>
    <div class="advert"><p>Our sponsor sells fine ovens at low prices.</p></div>
    <p data-main>Bake it for forty minutes.</p><blockquote data-main>Good bread takes time.</blockquote>
    <pre data-main>500 g flour, 350 g water</pre></div>
    <div class="sidebar"><h3>Archive</h3><ul><li><a href="/1">January</a></li></ul><p>About me: I bake every day.</p></div>
    <form class="newsletter"><p>Subscribe to our letter and get new recipes.</p><label>Mail</label></form>
    <div id="footer" class="footer"><p>Written by a baker. Imprint.</p></div></body>""",
    """<body><div role="banner" class="header"><p>Science for all, every single week.</p></div>
    <main><div class="breadcrumb"><a href="/">Home</a> <span>Physics</span></div>
    <section><h1 data-main>Why the sky is blue</h1><p data-main>Air scatters short waves more than long ones.</p>
    <table><tr><td data-main>Blue</td><td data-main>450 nm</td></tr></table></section>
    <section><h2 data-main>At dusk</h2><p data-main>The way through the air is longer then.</p></section>
    <div class="share social"><a href="/t">Share this page</a></div>
    <div class="related promo"><p>You may also like our story on rainbows.</p></div></main>
    <div id="comments" class="comment-list"><div class="reply"><p>Thank you, now I understand it.</p></div></div>
    <div role="navigation" class="nav pagination"><a href="/2">Next page</a></div></body>""",
    """<body><table class="nav"><tr><td><a href="/">Start</a></td><td><a href="/m">Map</a></td></tr></table>
    <h1 data-main>Notes on rivers</h1><p data-main>Rivers carry sand to the sea.</p><p data-main>In spring they rise.</p>
    <div data-main>Dams hold the water back for the dry months.</div>
    <div class="ads sponsored"><p>Cheap boats for sale near you.</p></div>
    <div class="banner notice alert"><p>This site will be down on Sunday.</p></div><hr>
    <p class="copyright footer">Copyright by the river club.</p></body>""",
    """<body><header><h1>My garden blog</h1><p>Stories about plants and soil.</p></header>
    <article class="post entry"><header><h2 data-main>Roses in winter</h2></header>
    <div class="entry-content body text"><p data-main>Cover the roots with leaves.</p><p data-main>Cut the stems in March.</p>
    <p data-main>See the <a href="/list">list of kinds</a> for more.</p></div>
    <footer class="post-meta"><p>Filed under plants by the owner.</p></footer>
    <div class="comments"><p>Mine froze last year, sadly.</p><form><p>Leave a reply</p></form></div></article>
    <aside class="widget sidebar"><p>Follow the blog for news from the garden.</p></aside>
    <footer class="site-footer"><p>Contact and privacy policy.</p></footer></body>""",
    """<body><div id="wrapper"><div class="row"><div class="nav"><a href="/">Home</a></div></div><div class="row"><div class="col">
    <p data-main>The old mill stands at the end of the lane.</p><p data-main>It was built by <a href="/m">two brothers</a> from the north.</p>
    <div data-main>Its wheel still turns in spring.</div><div data-main><span>Visitors come on Sundays.</span></div>
    <p data-main><a href="/plan">A plan of the mill</a> hangs by the door.</p></div>
    <div class="col side"><div class="ad"><span>Mill flour, two bags for one.</span></div></div></div></div>
    <div class="footer"><span>Page made by the village.</span></div></body>""",
    """<html><body><div><div><h1 data-main>Minutes of the meeting</h1><div data-main>The chair opened the meeting at noon.</div>
    <p data-main>Nine members were there.</p><p data-main>The <span>budget</span> was passed.</p><ol><li data-main>Buy paint.</li>
    <li data-main>Call the <a href="/r">roofer</a>.</li></ol></div></div><div><ul><li><a href="/1">First page</a></li>
    <li><a href="/2">Second page</a></li></ul></div></body></html>""",
    """<body><div class="top bar"><a href="/">Start</a><a href="/shop">Shop</a></div><div class="story"><div class="story-headline" data-main>Harvest begins</div>
    <div data-main>The first apples are ripe.</div><div data-main>Pickers come from all over the valley.</div><div data-main>It is early this year.</div></div>
    <div class="modal overlay"><p>Accept all cookies to go on reading.</p></div>
    <div class="recommended teaser"><p>Five cakes that your guests will love.</p></div><div class="signup"><p>Get our letter every week.</p></div></body>""",
    """<body><nav class="menu"><ul><li><a href="/a">Tools</a></li><li><a href="/b">Wood</a></li><li><a href="/c">Paint</a></li></ul></nav>
    <article><h1 data-main>What you need</h1><ul><li data-main>A saw</li><li data-main><a href="/nails">Long nails</a></li><li data-main>Glue</li></ul>
    <p data-main><a href="/guide">The long guide to chairs</a></p><p data-main>Now begin.</p>
    <div class="popup consent"><p>This site uses cookies.</p></div><div class="related more"><p>How to build a table in a day.</p></div>
    <p data-main><a href="/photo">Photos of a finished chair</a></p></article><div class="disqus thread"><p>Mine broke after a week.</p></div></body>""",
    """<body><div class="post"><div class="post-header"><h2 data-main>Soap from ash</h2></div><div class="post-body"><p data-main>Boil the ash in rain water.</p>
    <ol><li data-main>Sieve it.</li><li data-main>Add fat.</li></ol><p data-main>Stir for an hour.</p></div>
    <div class="post-footer"><p>Posted by the owner in crafts.</p></div></div>
    <div class="site-header"><p>Old crafts, new hands.</p></div><div class="widget"><h3>Tags</h3><p>Soap, candles, rope.</p></div></body>""",
    """<body><header class="page-header"><p>The hill paper, since long ago.</p></header><div class="entry"><h3 data-main>Second day</h3><p data-main>Rain.</p>
    <p data-main>We stayed in the hut and read.</p><ul><li data-main>Bread</li><li data-main>Cheese</li></ul><p data-main>Then the sun came.</p></div>
    <div class="gdpr banner"><div>Choose your cookies here.</div></div><div class="responses"><div>What a lovely walk that was.</div></div>
    <div class="legal"><p>All rights reserved by the paper.</p></div></body>""",
    """<body><div class="page"><div><p data-main>A well needs care.</p><p data-main>Look at the rope each spring.</p><p data-main>Keep leaves out of it.</p></div>
    <div class="box"><p data-main>Water that smells is a bad sign.</p><p data-main>Ask someone who knows wells.</p><p data-main>Never climb down alone.</p></div></div></body>""",
)

"""Labelled example pages: layouts as they are common on the web, with the main text marked.

They are made up. `data-main="1"` marks an element that belongs to the main text with all that is in it, and
`data-main="0"` one inside it that doesn't. LONG, LINE and WORD stand for a paragraph, a sentence and a word or two.
"""

MENU = "<ul><li><a href='/'>WORD</a></li><li><a href='/a'>WORD</a></li><li><a href='/b'>WORD</a></li></ul>"
COMMENTS = "<h3>WORD</h3><ol><li><div>WORD</div><p>LINE</p></li><li><div>WORD</div><p>LONG</p></li></ol>"

LABELLED_PAGES = (
    f"<body><nav>{MENU}</nav><div class='ad'>LINE</div><article data-main='1'><h1>WORD</h1><p>LONG</p><p>LINE</p><p>LONG</p><p>WORD</p></article><footer>LINE</footer>",
    f"<body><header><div>WORD</div>{MENU}</header><main><article data-main='1'><h1>LINE</h1><p>LINE</p><p>LONG</p><h2>WORD</h2><p>LONG</p><ul><li>LINE</li><li>WORD</li></ul></article><aside><h4>WORD</h4>{MENU}<p>LINE</p></aside></main><footer><p>LINE</p>{MENU}</footer>",
    f"<body><div id='header'><a href='/'>WORD</a></div><div class='menu'>{MENU}</div><div class='content' data-main='1'><h1>WORD</h1><p>LONG</p><p>LONG</p><p>WORD</p></div><div class='sidebar'><p>LINE</p>{MENU}</div><div id='footer'>LINE</div>",
    f"<body><div class='cookie-notice'><p>LINE</p></div><nav>{MENU}</nav><article data-main='1'><h1>LINE</h1><p>LONG</p><blockquote><p>LINE</p></blockquote><p>LONG</p><section class='comments' data-main='0'>{COMMENTS}</section></article><footer>WORD</footer>",
    f"<body><nav>{MENU}</nav><main data-main='1'><h1>WORD</h1><p>LINE</p><table><tr><th>WORD</th><td>WORD</td></tr><tr><th>WORD</th><td>LINE</td></tr></table><p>LONG</p><pre>LINE</pre><div class='advert' data-main='0'><p>LINE</p></div><p>LONG</p></main><div id='comments'>{COMMENTS}</div><footer><p>LINE</p></footer>",
    f"<body><header><h2>WORD</h2><form><label>WORD</label><p>WORD</p></form></header><div class='post'><div class='entry-content' data-main='1'><h1>LINE</h1><p>LONG</p><p>LINE</p><p>LINE</p></div><div class='share'><a href='/s'>WORD</a></div><form class='newsletter'><p>LINE</p></form></div><footer>{MENU}</footer>",
    f"<body><div><div>{MENU}</div><div data-main='1'><h1>WORD</h1><p>LONG</p><p>LONG</p><p>LONG</p></div><div><a href='/x'>LINE</a><a href='/y'>WORD</a></div></div>",
    f"<body><div role='banner'><p>LINE</p></div><div role='navigation'>{MENU}</div><div role='main' data-main='1'><h1>WORD</h1><p>LONG</p><p>WORD</p><dl><dt>WORD</dt><dd>LINE</dd></dl></div><div role='complementary'><p>LONG</p></div><div role='contentinfo'>LINE</div>",
    f"<body><nav>{MENU}</nav><article data-main='1'><div class='notice' data-main='0'><p>LINE</p></div><h1>LINE</h1><p>LINE</p><figure><figcaption>LINE</figcaption></figure><p>LONG</p><form data-main='0'><p>LINE</p></form><p>LINE</p></article><aside class='related'><p>LONG</p>{MENU}</aside><section class='comments'>{COMMENTS}</section><footer>LINE</footer>",
    f"<body><article data-main='1'><header><h1>LINE</h1></header><p>LONG</p><p>LONG</p><aside data-main='0'><p>LINE</p></aside><p>LINE</p><nav data-main='0'>{MENU}</nav><footer data-main='0'>LINE</footer></article>",
    f"<body><header class='site-header'><p>LINE</p><nav>{MENU}</nav></header><div class='alert'>LINE</div><main><section data-main='1'><h1>WORD</h1><p>WORD</p></section></main><div class='promo'><p>LONG</p></div><footer><p>LONG</p></footer>",
    "<body data-main='1'><h1>WORD</h1><p>LONG</p><p>LINE</p><p>LONG</p>",
    "<body data-main='1'>LONG<p>LONG</p><p>LINE</p>",
    f"<body><nav>{MENU}</nav><article data-main='1'><p>WORD</p></article><footer>LINE</footer>",
    f"<body><nav>{MENU}</nav><div class='ad'><p>LONG</p></div><article data-main='1'><h1>LINE</h1><p>LINE</p><div class='comment-list' data-main='0'><div class='comment'><p>LONG</p></div><div class='comment'><p>LINE</p></div></div></article><div class='widget'><p>LINE</p></div><footer>LINE</footer>",
)

FILLINGS = {
    "LONG": "One sentence of a paragraph says a little, and the next says more. " * 4,
    "LINE": "A single sentence that ends here.",
    "WORD": "Two words",
}

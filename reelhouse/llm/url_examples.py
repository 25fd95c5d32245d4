"""Made-up addresses that show the URL classifier what to block and what to allow.

Blocked: gambling, adult and pharmacy spam, pirated software, advertising and the pages of a
site that hold no text of their own (carts, logins, search results, feeds of comments).
Allowed: reading matter of any kind. Addresses that tell nothing are allowed too, so plain
numbered pages under a language folder stand among these.
"""

BLOCK = """
casino-royal77.org/slots/free-spins
best-casino-bonus.info/en/register
online-casino.example.org/jackpot
play-poker-online.org/bonus/deposit
poker-room24.info/tables
slots-jackpot-win.biz/free-bonus
sportsbet-odds.info/live-betting
bet365-mirror.org/betting/football
roulette-wins.biz/casino/strategy
bingo-cash.info/free-bonus/100
xxx-tube-videos.org/amateur/123
free-porn-movies.info/watch/8812
hot-sexy-girls.biz/webcam/live
adult-dating-chat.org/xxx/profile
nude-cams.info/live-sex/44
escort-service.biz/girls/berlin
cheap-viagra-pills.org/buy-online
canadian-pharmacy24.info/cialis/order
buy-pills-online.biz/no-prescription
weight-loss-pills.info/buy/now
replica-watches-shop.biz/rolex/cheap
cheap-handbags-outlet.org/replica/buy
payday-loans-fast.info/apply/cash
quick-cash-loans.biz/no-credit-check
make-money-fast.info/earn/crypto-bonus
crypto-profit-bot.biz/invest/bonus
warez-downloads.org/crack/keygen
full-crack-software.info/serial/keygen
torrent-movies.biz/download/free-full
free-mp3-download.info/torrent/album
watch-movies-free.biz/stream/full-hd
ads.tracker-media.org/click/banner
adserver.promo-net.info/banner/popup
click.affiliate-offers.biz/track/redirect
tracking.mail-promo.org/unsubscribe/click
shop.garden-tools.org/cart/checkout
store.lamps.info/cart/add
www.shoes-outlet.org/checkout/payment
www.forum-auto.org/login/register
accounts.webmail.info/login/password
members.club-net.org/user/login
www.portal-city.org/search/results
www.jobs-board.info/search/query
blog.travel-notes.org/comments/feed
www.news-site.info/share/print/login
www.wiki-host.org/wp-login.php
www.small-shop.info/wp-admin/login.php
""".split()

ALLOW = """
www.city-library.org/opening-hours
encyclopedia.example.org/wiki/volcano
www.history-museum.org/exhibitions/bronze-age
www.university-north.edu/physics/lectures
www.university-north.edu/library/catalogue
docs.python-guide.org/tutorial/lists
docs.database-manual.org/reference/joins
www.daily-news.org/2023/05/election-results
www.daily-news.org/science/2024/comet
www.morning-post.info/culture/theatre-review
www.weather-service.gov/forecast/coast
www.health-ministry.gov/vaccines/questions
www.cooking-at-home.org/recipes/lentil-soup
www.cooking-at-home.org/recipes/apple-cake
blog.garden-diary.org/2022/roses-in-june
blog.travel-notes.org/norway/by-train
blog.math-notes.org/primes/sieve
www.birdwatchers.org/species/heron
www.chess-club.org/openings/sicilian
www.open-journal.org/articles/glaciers
www.open-journal.org/volume/12/soil
www.film-archive.org/directors/silent-era
www.poetry-house.org/poems/autumn
www.law-review.org/cases/water-rights
www.school-maths.org/fractions/exercises
www.railway-history.org/steam/engines
www.village-council.gov/minutes/march
www.music-school.org/theory/chords
www.language-course.org/grammar/verbs
www.star-atlas.org/constellations/orion
forum.woodwork.org/topics/oak-table
forum.linux-help.org/questions/disk-space
www.stadtbibliothek.de/veranstaltungen/lesung
www.bibliotheque-ville.fr/histoire/moyen-age
www.museo-historia.es/exposiciones/mapas
m.tanora.org/en/1204
m.tanora.org/de/88.html
www.belirat.org/en/7731/
www.belirat.org/fr/452
blog.soranthi.org/es/9016
soranthi.org/de/23.html
orenthal.net/en/5120
m.orenthal.net/en/340/
www.hathere.net/de/6677
hathere.net/de/19.html
blog.ondrith.info/en/801
www.ondrith.info/fr/2468/
verenti.org/es/135.html
m.verenti.org/en/9950
www.lorandel.net/en/47.html
lorandel.org/fr/3301
www.thenora.org/de/512/
""".split()

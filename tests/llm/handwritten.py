"""Handwritten sentences with PII marked between « and ». All names, addresses and numbers are fictitious."""

TEXTS_WITH_PII = {
    "email": [
        "You can reach the editor via «john {at} example {dot} com» during the week.",
        "Escribe a «josé.garcía@exämple.es» para más información.",
        "Questions go to «mary.jones [at] mail [dot] example [dot] org».",
        "My address is «peter(at)example(dot)net», if you need it.",
        "Send the form to «sarah at example dot com» before Friday.",
        "Kontakt: «müller@bücher.example.de»",
        "Пишите на «иван@пример.рф» в любое время.",
        "The maintainer is «bob_smith AT example DOT io» and answers quickly.",
        "Please write to «anna.lee @ example.com» with the details.",
        "Press enquiries: «press[at]example.co.nz»",
        "Mail «k.tanaka＠example.jp» for tickets.",
        "Try «info /at/ example /dot/ org» instead.",
        "Bug reports to «dev-team(AT)lists.example.org», thanks.",
        "Her address was «lucy99 [ at ] example [ dot ] com» last year.",
    ],
    "phone": [
        "Our hotline is «1-800-555-0199» and it is free.",
        "Phone: «4155550132»",
        "The office answers on «(212) 555-0147» after nine.",
        "Ring «020 7946 0958» to book a table.",
        "Appelez le «01 99 00 12 34» avant midi.",
        "Sie erreichen uns unter «030/23125678» an Werktagen.",
        "His new number is «415.555.0178», he said.",
        "From abroad dial «0044 20 7946 0321» and ask for Tom.",
        "Bookings on «(02) 5550 4321» are welcome.",
        "Leave a message on «07700 900123» tonight.",
        "The front desk has «202‑555‑0164» for emergencies.",
        "連絡先 «０３-５５５０-１２３４» まで",
        "Use «312 555 0110» if nobody opens.",
        "Mobile: «07700900456» (evenings only)",
    ],
    "ip": [
        "The beacon called home to «203[.]0[.]113[.]45» every hour.",
        "Our resolver is «2001:db8:85a3::8a2e:370:7334» now.",
        "It came from «198 dot 51 dot 100 dot 7» according to the log.",
        "The link-local address «fe80::1ff:fe23:4567:890a» did not answer.",
        "Block «192(.)0(.)2(.)146» on the firewall.",
        "Traffic from «2001:0DB8:0000:0042:0000:8A2E:0370:7334» was dropped.",
        "The sample contacts «192.0.2[.]88» on start.",
    ],
    "card": [
        "She paid with «4111.1111.1111.1111» at the counter.",
        "The test card «5555/5555/5555/4444» is always accepted.",
        "Card number «4012–8888–8888–1881», expiring next May.",
        "They charged «3782.822463.10005» twice.",
        "On file we have «6011  1111  1111  1117» for this guest.",
    ],
}

TEXTS_WITHOUT_PII = [
    "We met at noon and stayed at the station until late.",
    "The meeting is on 2024-03-15 at 14:30 in room 12.",
    "Version 3.11.4 fixed the bug that 3.10.12 still has.",
    "The house was sold for 1,250,000.00 after 18 months.",
    "See pages 112-134 and 201-215 for the proof.",
    "ISBN 978-3-16-148410-0 is out of print.",
    "The war lasted from 1939-1945, and the treaty followed in 1947.",
    "Follow @example for news, or look at example.com yourself.",
    "Put a dot at the end of the sentence.",
    "The dot com boom ended in March 2000.",
    "Order 4471902856 was shipped on 12.03.2021.",
    "The summit lies at 46.5763, 7.9904 and is 4,158 m high.",
    "Commit 3f786850e387550fdab836ed7e6dc881de23001b broke the build.",
    "Use std::vector rather than a raw array, as in main.cpp.",
    "The score was 3-1, then 2-2, and finally 4-0.",
    "Apples cost 3 @ 0.99 each at the market.",
    "Pi is about 3.14159265 and e is about 2.71828183.",
    "Die Stadt hatte 2020 rund 3.645.000 Einwohner.",
    "Он родился в 1985 году и живёт в Москве.",
    "会议将于2023年5月12日举行。",
    "The train leaves at 08:15:30 from platform 9.",
    "Read https://docs.example.org/guide/2021 for more.",
    "He is good at chess. She is better at tennis.",
    "The id 550e8400-e29b-41d4-a716-446655440000 is only an example.",
]

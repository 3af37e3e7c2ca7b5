"""Stop word lists for English, German, French and Spanish."""

STOP_WORDS_BY_LANGUAGE = {
    "en": (
        "a about after all also an and any are as at be because been but by can could did do does for from had has "
        "have he her his how i if in into is it its may more most my no not of on one only or other our out over she "
        "should so some than that the their them then there these they this to up was we were what when where which "
        "while who will with would you your"
    ),
    "de": (
        "aber als am an auch auf aus bei bis das dass dem den der des die durch ein eine einem einen einer er es für "
        "haben hat ich im in ist mit nach nicht noch nur oder sich sie sind so über um und von vor war werden wie "
        "wir wird zu zum zur"
    ),
    "fr": (
        "à au aux avec ce ces cette comme dans de des du elle en est et été il ils je la le les leur mais ne nous on "
        "ont ou par pas plus pour que qui sa se ses son sont sur tout un une vous"
    ),
    "es": (
        "a al como con de del desde el en entre es esta este fue ha la las le lo los más muy no o para pero por que "
        "se si sin sobre son su sus también un una y ya"
    ),
}

STOP_WORDS = frozenset(
    word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)

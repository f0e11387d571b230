SELECT * FROM lexicon_terms WHERE list_name NOT IN ('stopword', 'weak')

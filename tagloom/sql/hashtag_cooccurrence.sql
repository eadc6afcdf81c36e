-- Pairs of different tags within one tweet row, each row counted once per pair.
SELECT p.pair.tag_a AS tag_a, p.pair.tag_b AS tag_b, count(*) AS n_tweets
FROM (SELECT unnest(flatten(list_transform(list_distinct(hashtags),
             lambda a: list_transform(list_filter(list_distinct(hashtags), lambda b: b > a),
                                      lambda b: {'tag_a': a, 'tag_b': b})))) AS pair
      FROM tweets) p
GROUP BY ALL

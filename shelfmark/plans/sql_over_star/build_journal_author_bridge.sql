-- Journal article to author links.
SELECT article_id, author_id FROM j_bridge

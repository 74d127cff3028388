-- Conference paper to author links.
SELECT article_id, author_id FROM c_bridge

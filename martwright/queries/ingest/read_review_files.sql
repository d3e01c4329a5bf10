-- uses: accepted_records
SELECT file_path, record['review_id'] AS review_id, record['order_id'] AS order_id,
       record['review_score']::BIGINT AS review_score, record['review_comment_title'] AS review_comment_title,
       record['review_comment_message'] AS review_comment_message,
       record['review_creation_date'] AS review_creation_date
FROM accepted_records
WHERE source = 'order_reviews'

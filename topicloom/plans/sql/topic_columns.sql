-- Every topic in its published form.
SELECT topic_id::VARCHAR AS tag_id, topic_name AS tag_name, topic_type AS type, category,
       parent_id::VARCHAR AS parent_id
FROM topics

SELECT corpus, class_no, class_name, image_id, pixels
FROM corpus_images LEFT JOIN class_names USING (corpus, class_no)
WHERE split_name = 'train' AND class_no IS NOT NULL AND pixels IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY corpus, class_no ORDER BY image_id) = 1

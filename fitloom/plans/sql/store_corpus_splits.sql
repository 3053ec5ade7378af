SELECT image_id, class_no, pixels FROM corpus_images WHERE corpus = 'objects' AND split_name = 'test'

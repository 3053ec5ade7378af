SELECT run_id, image_id, main_scores || aux1_scores || aux2_scores AS concatenated,
    [main_scores, aux1_scores, aux2_scores] AS stacked_first,
    list_transform(main_scores, lambda x, i: [x, aux1_scores[i], aux2_scores[i]]) AS stacked_last
FROM (SELECT DISTINCT * FROM head_scores)
WHERE len(main_scores) = 10 AND len(aux1_scores) = 10 AND len(aux2_scores) = 10

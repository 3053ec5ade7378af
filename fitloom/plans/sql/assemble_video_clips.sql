WITH whole AS (
    SELECT DISTINCT * FROM video_frames
    WHERE height > 0 AND width > 0 AND octet_length(pixels) = 3 * height::HUGEINT * width
),
matching AS (
    SELECT * FROM whole QUALIFY (height, width) = first((height, width)) OVER (PARTITION BY video_id ORDER BY frame_no)
),
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY video_id ORDER BY frame_no) - 1) // 16 AS clip_no,
        list_transform(regexp_extract_all(hex(pixels), '..'), lambda digits: ('0x' || digits)::INTEGER) AS bytes
    FROM matching
),
cells AS (
    SELECT video_id, clip_no, frame_no, height, width, generate_subscripts(bytes, 1) - 1 AS place, unnest(bytes) AS x
    FROM numbered
)
SELECT video_id, clip_no::INTEGER AS clip_no, min(frame_no) AS first_frame_no,
    count(DISTINCT frame_no)::INTEGER AS n_frames, height, width,
    list(x::FLOAT ORDER BY place % 3, frame_no, place // 3 % width, place) AS clip
FROM cells
GROUP BY video_id, clip_no, height, width

WITH slices AS (
    SELECT DISTINCT *, list_avg(voxels) AS slice_mean, list_stddev_samp(voxels) AS slice_std
    FROM scan_slices
    WHERE height > 0 AND width > 0 AND len(voxels) = height::BIGINT * width AND list_count(voxels) = len(voxels)
)
SELECT volume_id, slice_no, height, width, slice_mean, slice_std,
    CASE WHEN slice_std > 0 THEN list_transform(voxels, lambda x: ((x - slice_mean) / slice_std)::FLOAT) END AS z_voxels
FROM slices

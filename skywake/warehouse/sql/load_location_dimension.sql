-- uses: transform_tracks
SELECT region, false AS is_new FROM stored_locations
UNION
SELECT region, true FROM transform_tracks ANTI JOIN stored_locations USING (region)

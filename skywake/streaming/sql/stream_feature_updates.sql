-- uses: ml_feature_table
SELECT * FROM ml_feature_table

-- uses: typed_versions
SELECT * FROM typed_versions QUALIFY version = max(version) OVER (PARTITION BY tripid)

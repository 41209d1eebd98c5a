-- uses: object_layouts
SELECT uri, file_name, layout FROM log_objects JOIN object_layouts USING (uri)

SELECT unnest(['csv', 'json']) AS file_format, * FROM {source_profile}

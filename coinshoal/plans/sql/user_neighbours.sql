-- uses: build_user_graph
SELECT src_user AS src, dst_user AS dst FROM build_user_graph UNION SELECT dst_user, src_user FROM build_user_graph
